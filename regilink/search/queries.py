"""Queries that build the search index and run the logged search requests against it."""

from pyspark.sql import DataFrame, SparkSession

from regilink.dataset import Dataset
from regilink.plans.refresh import publish_search_index, search_index_writes
from regilink.search import forms, index, submissions, suggestions
from regilink.threads import run_concurrently


def _published_index(dataset: Dataset) -> index.SearchIndex:
    return publish_search_index(
        dataset.lake, dataset.establishments, lambda: dataset.records
    )


def _unflagged_index(dataset: Dataset) -> index.SearchIndex:
    return index.build_search_index(index.unflagged_documents(dataset.establishments))


def _vocabulary(dataset: Dataset) -> DataFrame:
    return index.vocabulary(
        index.tokenised(index.unflagged_documents(dataset.establishments))
    )


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a search document for every named establishment, with its association flag."""
    return index.search_documents(Dataset(spark, folder).records)


def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full-text index and return its token occurrences."""
    return _published_index(Dataset(spark, folder)).postings.select(*index.OCCURRENCE)


def search_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest indexed token for each out-of-vocabulary query token."""
    dataset = Dataset(spark, folder)
    return suggestions.search_corrections(
        _vocabulary(dataset), dataset["search_requests"]
    )


def search_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent completions of each prefix, for autocomplete."""
    return suggestions.search_completions(_vocabulary(Dataset(spark, folder)))


def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each search form submission as a lookup, search or statistics request."""
    return submissions.classify_requests(Dataset(spark, folder)["raw_requests"])


def answer_form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Route each search form submission and return a summary of its response."""
    dataset = Dataset(spark, folder)
    return submissions.answer_form_requests(
        dataset["raw_requests"],
        dataset.records,
        dataset.stats,
        _published_index(dataset),
    )
