"""Batch lookups by key. An ``outcome`` column indicates success or failure.

Rows with the same ``request_id`` are duplicates of one request and get a single response.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, when

from regilink.functions.formats import SIRET, matches_pattern
from regilink.operators.gold import entity_documents
from regilink.operators.joins import semi_join, anti_join, skew_safe_join
from regilink.sources.buckets import BY_SIRET

# Outcome values that lookup clients depend on.
OK = "OK"
INVALID_FORMAT = "INVALID FORMAT"
SIRET_NOT_FOUND = "SIRET NOT FOUND"
NOT_FOUND = "Not Found"

# Status code and message returned to clients for each error outcome.
ERRORS = {
    INVALID_FORMAT: (400, "Le siret doit contenir 14 chiffres."),
    SIRET_NOT_FOUND: (404, "Le siret %s est inconnu."),
    NOT_FOUND: (404, "Aucune donnee pour ce code postal."),
}


def validate_sirets(requests: DataFrame) -> DataFrame:
    """Add ``is_valid``, true if ``siret`` is exactly 14 ASCII digits. No checksum is verified."""
    return requests.withColumn(
        "is_valid", coalesce(matches_pattern(col("siret"), SIRET), lit(False))
    )


def find_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request and, if it is OK, the columns of the matching record.

    Records are deduplicated by SIRET, keeping the first row when sorted by the remaining columns.
    They are filtered to the requested SIRETs beforehand. If they include their buckets, bucket
    pruning skips the files that cannot contain those SIRETs.
    """
    validated_df = validate_sirets(requests)
    records = BY_SIRET.around(records, validated_df.filter("is_valid"))
    value_columns = [name for name in records.columns if name != "siret"]
    matched_df = (
        semi_join(records, validated_df.filter("is_valid"), "siret")
        .groupBy("siret")
        .agg(F.min(struct(*value_columns)).alias("record"))
    )
    outcome = (
        when(~col("is_valid"), INVALID_FORMAT)
        .when(col("record").isNull(), SIRET_NOT_FOUND)
        .otherwise(OK)
    )
    return skew_safe_join(validated_df, matched_df, "siret", "left").select(
        *requests.columns, outcome.alias("outcome"), "record.*"
    )


def lookup_sirets(golden_records: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the entity document fields for each (``request_id``, ``siret``) request."""
    responses = find_records(
        golden_records, requests.select("request_id", "siret").distinct()
    )
    return entity_documents(responses, "request_id", "outcome").select(
        "request_id",
        "identity.siret",
        "outcome",
        "identity.nom_raison_sociale",
        "identity.enseigne",
        "identity.status",
        "asso_id.id_rna",
        "location.*",
    )


def stats_documents(stats: DataFrame) -> DataFrame:
    """Convert each row of the postal code statistics to a nested document."""
    return stats.select(
        col("code_postal").alias("zone"),
        "total_entites",
        struct("associations", "entreprises_pures").alias("repartition"),
    )


def lookup_stats(stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up statistics for (``request_id``, ``postal_code``) requests by exact string match."""
    documents = stats_documents(stats)
    outcome = when(col("zone").isNull(), NOT_FOUND).otherwise(OK)
    return (
        requests.select("request_id", "postal_code")
        .distinct()
        .join(documents, col("postal_code") == col("zone"), "left")
        .select("request_id", outcome.alias("outcome"), *documents.columns)
    )


def error_struct(outcome: Column, lookup_key: Column) -> Column:
    """Build the error response struct: ``status_code``, ``error``, ``message`` and ``input``."""
    response = lit(None)
    for error, (status_code, message) in ERRORS.items():
        payload = struct(
            lit(status_code).alias("status_code"),
            lit(error).alias("error"),
            format_string(message, lookup_key).alias("message"),
            when(lit(error == SIRET_NOT_FOUND), lookup_key).alias("input"),
        )
        response = when(outcome == error, payload).otherwise(response)
    return response


def error_answers(
    establishments: DataFrame, siret_requests: DataFrame, stats_requests: DataFrame
) -> DataFrame:
    """Return the full error response for each failed request to either ``endpoint``.

    A request fails if and only if no establishment has its key, so the link and gold tables are
    not needed.
    """
    siret_results = find_records(
        establishments.select("siret", "status"), siret_requests
    )
    postal_requests = stats_requests.withColumnRenamed("postal_code", "code_postal")
    unmatched_requests = anti_join(postal_requests, establishments, "code_postal")
    return (
        siret_results.filter(col("outcome") != OK)
        .select(lit("siret"), "request_id", "outcome", "siret")
        .union(
            unmatched_requests.select(
                lit("stats"), "request_id", lit(NOT_FOUND), "code_postal"
            )
        )
        .toDF("endpoint", "request_id", "outcome", "asked")
        .distinct()
        .withColumn("answer", error_struct(col("outcome"), col("asked")))
        .select("endpoint", "request_id", "answer.*")
    )
