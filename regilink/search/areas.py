"""Postal code area filters. An area is a value and the postal code prefix length to compare."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, when

from regilink.functions.text import null_if_empty
from regilink.operators.joins import (
    semi_join,
    without_broadcast_if_large,
    skew_safe_join,
)

AREA = ["area", "area_length"]

_EXACT_MATCH_LENGTH = -1


def with_area(requests: DataFrame) -> DataFrame:
    """Return distinct requests with their area: ``dept`` as a prefix, else exact ``postal_code``.

    Both are matched literally. A request with neither gets an empty area, which matches all rows.
    """
    dept, postal_code = (null_if_empty(col(name)) for name in ("dept", "postal_code"))
    area = coalesce(dept, postal_code, lit(""))
    length = when(
        dept.isNull() & postal_code.isNotNull(), _EXACT_MATCH_LENGTH
    ).otherwise(F.length(area))
    return (
        requests.select("request_id", "q", area, length)
        .toDF("request_id", "q", *AREA)
        .distinct()
    )


def _postal_code_area() -> Column:
    """Derive a row's area key from its ``postal_code`` and ``area_length``."""
    code = col("postal_code")
    length = col("area_length")
    return (
        when(length == 0, "")
        .when(length == _EXACT_MATCH_LENGTH, code)
        .otherwise(left(code, length))
    )


def filter_area(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``postal_code`` matches their area."""
    return df.filter(_postal_code_area() == col("area"))


def postings_by_area(postings: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return each posting once per matching area in which its ``token`` is requested.

    Each posting is expanded to one area key per requested prefix length, so this remains an
    equi-join even if a frequent token is requested in every postal code.
    """
    lookup_keys = without_broadcast_if_large(lookup_keys)
    lengths = lookup_keys.select("token", "area_length").distinct()
    expanded_df = skew_safe_join(postings, lengths, "token").withColumn(
        "area", _postal_code_area()
    )
    return semi_join(expanded_df, lookup_keys, ["token", *AREA])
