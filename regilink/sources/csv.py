"""Strict reader for the registries' CSV files, with all columns read as strings."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from regilink.sources import records
from regilink.sources.filesystem import list_files


def csv_scan(spark: SparkSession, pattern: str, separator: str) -> DataFrame:
    """Read the UTF-8 CSV files matching a path or glob pattern, without deduplicating.

    Double-quoted values may contain separators, doubled quotes and line breaks; in unquoted values
    a quote is a literal character. Empty fields become null. The read fails on mismatched headers
    (case-sensitive), a record with the wrong number of fields, or an unclosed quote.

    Raises:
        FileNotFoundError: if no file matches.
    """
    paths = [file.path for file in list_files(spark, pattern)]
    if not paths:
        raise FileNotFoundError(f"No file matches {pattern}")
    lines = records.read_lines(spark, paths)
    chunk_stats = records.chunk_outline(lines, separator)
    column_names = _common_header(chunk_stats, separator, pattern)
    error = raise_error(
        format_string("Malformed record (%s) in %s", "reason", "file_path")
    )
    return (
        records.records(lines, chunk_stats, separator, len(column_names))
        .filter(when(col("reason").isNull(), True).otherwise(error))
        .select(*records.values(column_names))
    )


def _common_header(chunk_stats: DataFrame, separator: str, pattern: str) -> list[str]:
    header_rows = chunk_stats.select("header").dropna().distinct().toLocalIterator()
    headers = (
        next(csv.reader([row.header], delimiter=separator)) for row in header_rows
    )
    column_names = next(headers, None)
    if column_names is None or any(header != column_names for header in headers):
        raise ValueError(f"The files of {pattern} have no common header")
    return column_names


def sample_source(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Limit ``df`` to ``max_rows`` arbitrary rows for development runs. None means no limit."""
    return df if max_rows is None else df.limit(max_rows)
