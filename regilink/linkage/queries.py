"""Queries that link the two registries, resolve the links and report on them."""

from pyspark.sql import DataFrame, SparkSession

from regilink.dataset import Dataset
from regilink.linkage import (
    keys,
    links,
    national,
    organisations,
    reports,
    twins,
)
from regilink.operators.normalize import RNA, require_columns
from regilink.threads import run_concurrently


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the cleaned name and location keys used to match each record."""
    return Dataset(spark, data_dir).row_keys


def exact_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records with the same cleaned name in the same department."""
    return links.find_exact_links(Dataset(spark, data_dir).keys)


def fuzzy_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and score records with similar cleaned names in the same postal code."""
    return links.find_fuzzy_links(Dataset(spark, data_dir).keys)


def link_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of exact and fuzzy links between establishments and associations."""
    dataset = Dataset(spark, data_dir)
    links.log_link_count(dataset.links)
    return dataset.links


def link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links."""
    return twins.count_weighted_links(
        twins.build_weighted_links(Dataset(spark, data_dir).keys)
    )


def folded_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact links after normalizing accents, punctuation and word order."""
    dataset = Dataset(spark, data_dir)
    return links.find_normalized_name_links(dataset.keys, dataset.links)


def duplicate_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate associations by self-joining the RNA registry."""
    records = keys.select_named_records(Dataset(spark, data_dir).associations, RNA)
    return links.find_duplicate_records(keys.materialize_match_keys(records))


def approx_national_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names nationwide, with or without a postal code."""
    dataset = Dataset(spark, data_dir)
    titles = require_columns(dataset[RNA], ["id"]).select("titre")
    return national.find_national_name_pairs(
        dataset.establishments.select("enseigne"), titles
    )


def unlinked_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List associations missing from the golden record, with the reason and closest candidate."""
    dataset = Dataset(spark, data_dir)
    return reports.find_unlinked_associations(dataset[RNA], dataset.keys)


def ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting links that need manual review."""
    return reports.find_ambiguous_links(Dataset(spark, data_dir).links)


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matchable and linked record counts per registry and department."""
    dataset = Dataset(spark, data_dir)
    return reports.compute_link_coverage(
        dataset.establishments,
        dataset.associations,
        dataset.keys,
        dataset.spanning_links,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the link count varies with the fuzzy threshold."""
    return reports.sweep_thresholds(Dataset(spark, data_dir).keys)


def block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name comparisons per postal code to identify large blocks."""
    return reports.compute_block_sizes(Dataset(spark, data_dir).row_keys)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline name similarity quantiles for comparison with the fuzzy threshold."""
    return reports.compute_score_quantiles(Dataset(spark, data_dir).row_keys)


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency name tokens that may belong on the stopword list."""
    return reports.find_stopword_candidates(Dataset(spark, data_dir).row_keys)
