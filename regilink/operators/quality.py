"""Data quality checks for the bronze tables: rejected rows, invalid formats and duplicate keys."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from regilink.functions import formats
from regilink.functions.formats import parse_coordinate, matches_pattern, extract_siren
from regilink.operators.joins import skew_safe_join
from regilink.operators.normalize import BAN, ID_COLUMN, REQUIRED_COLUMNS, RNA, SIRENE
from regilink.operators.summaries import summary_rows

# Format validators by source and column. Each is a predicate on a non-null value.
FORMAT_CHECKS: dict[str, dict[str, Callable[[Column], Column]]] = {
    SIRENE: {
        "siret": lambda value: matches_pattern(value, formats.SIRET),
        "siren": lambda value: matches_pattern(value, formats.SIREN_PATTERN)
        & (value == extract_siren(col("siret"))),
        "etatadministratifetablissement": lambda value: matches_pattern(
            value, formats.STATUS_PATTERN
        ),
        "codepostaletablissement": lambda value: matches_pattern(
            value, formats.POSTAL_CODE_PATTERN
        ),
    },
    RNA: {
        "id": lambda value: matches_pattern(value, formats.RNA_ID_PATTERN),
        "adrs_codepostal": lambda value: matches_pattern(
            value, formats.POSTAL_CODE_PATTERN
        ),
    },
    BAN: {
        "code_postal": lambda value: matches_pattern(
            value, formats.POSTAL_CODE_PATTERN
        ),
        "lat": lambda value: parse_coordinate(value, formats.MAX_LATITUDE).isNotNull(),
        "lon": lambda value: parse_coordinate(value, formats.MAX_LONGITUDE).isNotNull(),
    },
}


def for_each_source(
    audit: Callable[[DataFrame, str], DataFrame], bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Run an audit on each bronze table and union the results, with a leading ``source`` column."""
    result_dfs = (
        audit(df, source).select(lit(source).alias("source"), "*")
        for source, df in bronze.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def rejected_rows(bronze: DataFrame, source: str) -> DataFrame:
    """Return the ID, ``missing`` columns and full ``record`` of each row excluded from silver."""
    null_checks = {name: col(name).isNull() for name in REQUIRED_COLUMNS[source]}
    return bronze.filter(reduce(or_, null_checks.values())).select(
        col(ID_COLUMN[source]).alias("record_id"),
        true_condition_names(null_checks).alias("missing"),
        map_from_arrays(lit(bronze.columns), array(*bronze.columns)).alias("record"),
    )


def format_checks(bronze: DataFrame, source: str) -> DataFrame:
    """Count the null, valid and invalid values of each checked column in a single scan."""

    def count_by_validity(name: str, is_valid: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_rows"),
            count_if(is_valid).alias("valid_rows"),
            (count(name) - count_if(is_valid)).alias("invalid_rows"),
        )

    counts = (
        count_by_validity(name, check(col(name)))
        for name, check in FORMAT_CHECKS[source].items()
    )
    return summary_rows(bronze, counts)


def repeated_keys(bronze: DataFrame, source: str) -> DataFrame:
    """Report each duplicate ID with its row count, distinct row count and conflicting columns.

    Only the ID column is shuffled to find duplicates; full rows are shuffled only for those IDs.
    """
    key = ID_COLUMN[source]
    duplicate_keys = bronze.groupBy(key).count().filter(col("count") > 1).select(key)
    versions = (
        skew_safe_join(bronze, duplicate_keys, key, "left_semi")
        .groupBy(*bronze.columns)
        .count()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return versions.groupBy(col(key).alias("record_id")).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        true_condition_names(
            {name: has_conflict(name) for name in bronze.columns}
        ).alias("differing"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Return the row count, non-null count (``filled``) and total character count per column."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(name).alias("filled"),
            zeroifnull(F.sum(length(name))).alias("characters"),
        )
        for name in bronze.columns
    )
    return summary_rows(bronze, profiles)
