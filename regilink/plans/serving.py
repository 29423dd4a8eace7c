"""Serve batch and single requests from the lake's published tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from regilink.operators.gold import entity_documents
from regilink.operators.lookup import (
    OK,
    error_struct,
    find_records,
    lookup_sirets,
    lookup_stats,
)
from regilink.plans.lake import Lake
from regilink.search.answers import search_ranked, search_results
from regilink.search.submissions import answer_form_requests
from regilink.sources.scratch import scratch_scope

# Batch handler for each request type.
REQUEST_HANDLERS: dict[str, Callable[[Lake, DataFrame], DataFrame]] = {
    "sirets": lambda lake, requests: lookup_sirets(_read_golden_record(lake), requests),
    "stats": lambda lake, requests: lookup_stats(lake["stats_view"].read(), requests),
    "searches": lambda lake, requests: search_results(lake.search_index(), requests),
    "ranked-searches": lambda lake, requests: search_ranked(
        lake.search_index(), requests
    ),
    "forms": lambda lake, requests: answer_form_requests(
        requests,
        _read_golden_record(lake),
        lake["stats_view"].read(),
        lake.search_index(),
    ),
}


def _build_request(lake: Lake, **params: str | None) -> DataFrame:
    columns = (lit(value).cast("string").alias(name) for name, value in params.items())
    return lake.spark.range(0, 1, 1, 1).select(col("id").alias("request_id"), *columns)


def _read_golden_record(lake: Lake) -> DataFrame:
    return lake["golden_record"].read_with_buckets()


def _to_response(result_df: DataFrame, query: str) -> dict:
    message = error_struct(col("outcome"), lit(query))["message"]
    row = result_df.drop("request_id").withColumn("message", message).first()
    document = row.asDict(recursive=True)
    outcome = document.pop("outcome")
    message = document.pop("message")
    return (
        document
        if outcome == OK
        else {"error": outcome, "message": message, "input": query}
    )


def describe_siret(lake: Lake, siret: str) -> dict:
    """Return the entity document for a SIRET, or an error. Only its bucket is read."""
    result_df = find_records(
        _read_golden_record(lake), _build_request(lake, siret=siret)
    )
    return _to_response(entity_documents(result_df, "outcome"), siret)


def describe_postal_code(lake: Lake, postal_code: str) -> dict:
    """Return the statistics document for a postal code, or an error."""
    stats = lake["stats_view"].read().filter(col("code_postal") == postal_code)
    return _to_response(
        lookup_stats(stats, _build_request(lake, postal_code=postal_code)), postal_code
    )


def search_once(
    lake: Lake, query: str, dept: str | None = None, postal_code: str | None = None
) -> dict:
    """Run a single search and return its result page, or an error."""
    request = _build_request(lake, q=query, dept=dept, postal_code=postal_code)
    with scratch_scope(lake.spark):
        return _to_response(search_results(lake.search_index(), request), query)
