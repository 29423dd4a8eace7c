"""Permissive reader for association shard deliveries that quarantines invalid files and records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from regilink.operators.joins import semi_join
from regilink.sources import records
from regilink.sources.filesystem import absolute_path, literal_pattern

# File name pattern, separator and expected header of association registry shards.
SHARD_PATTERN = "rna_waldec_*.csv"
SHARD_SEPARATOR = ";"
SHARD_COLUMNS = [
    "id",
    "titre",
    "adrs_codepostal",
    "adrs_libcommune",
    "adrs_numvoie",
    "adrs_typevoie",
    "adrs_libvoie",
    "objet",
    "objet_social1",
    "position",
    "date_creat",
    "maj_time",
]

_OPTIONS = {
    **records.TEXT_OPTIONS,
    "pathGlobFilter": SHARD_PATTERN,
    "recursiveFileLookup": "true",
}


class Delivery(NamedTuple):
    """Valid ``records`` with their ``file_path``, and ``rejects`` with their path and reason."""

    records: DataFrame
    rejects: DataFrame


def _lines_with_relative_paths(text_df: DataFrame, directory: str) -> DataFrame:
    start = len(absolute_path(text_df.sparkSession, directory).rstrip("/")) + 2
    encoded_path = regexp_replace("file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return records.text_lines(text_df).withColumn("file_path", substr(path, lit(start)))


def shard_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lines of all shards under ``directory``, with file paths relative to it."""
    text_df = (
        records.text_reader(spark).options(**_OPTIONS).text(literal_pattern(directory))
    )
    return records.in_read_order(_lines_with_relative_paths(text_df, directory))


def shard_line_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the lines of shards arriving under ``directory``, without line numbers."""
    reader = spark.readStream.schema(records.TEXT_SCHEMA).options(**_OPTIONS)
    return _lines_with_relative_paths(
        reader.text(literal_pattern(directory)), directory
    )


def _status() -> Column:
    prefix, suffix = SHARD_PATTERN.split("*")
    file_name = substring_index("file_path", "/", -1)
    header = records.fields(col("header"), SHARD_SEPARATOR, len(SHARD_COLUMNS))
    expected_header = struct(*map(lit, SHARD_COLUMNS), lit(None).cast("string"))
    return (
        when(~(file_name.startswith(prefix) & file_name.endswith(suffix)), "ignored")
        .when(~header.eqNullSafe(expected_header), "bad_header")
        .otherwise("ok")
    )


def _validate_shards(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's validation status, and the parsed records of the valid files."""
    chunk_stats = records.chunk_outline(lines, SHARD_SEPARATOR)
    status = _status().alias("status")
    files = chunk_stats.groupBy("file_path", status).agg(F.sum("lines").alias("lines"))
    parsed = records.records(lines, chunk_stats, SHARD_SEPARATOR, len(SHARD_COLUMNS))
    return files, semi_join(parsed, files.filter(col("status") == "ok"), "file_path")


def shard_report(lines: DataFrame) -> DataFrame:
    """Report each file's ``status`` and, for ``ok`` files, its good, short and long record counts.

    A record with an unclosed quote counts as short.
    """
    files, parsed = _validate_shards(lines)
    reason = col("reason")
    conditions = {
        "good_records": reason.isNull(),
        "short_records": reason != records.TOO_MANY_FIELDS,
        "long_records": reason == records.TOO_MANY_FIELDS,
    }
    counts = parsed.groupBy("file_path").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return files.join(counts, "file_path", "left").withColumns(
        {name: when(col("status") == "ok", zeroifnull(name)) for name in conditions}
    )


def read_delivery(lines: DataFrame) -> Delivery:
    """Split a delivery into valid records and rejects. A rejected file has a null ``record``."""
    files, parsed = _validate_shards(lines)
    bad_files = files.filter(col("status") == "bad_header").select(
        "file_path", col("status").alias("reason")
    )
    bad_records = parsed.filter(col("reason").isNotNull()).select(
        "file_path", "reason", "record"
    )
    return Delivery(
        parsed.filter(col("reason").isNull()).select(
            "file_path", *records.values(SHARD_COLUMNS)
        ),
        bad_records.unionByName(bad_files, allowMissingColumns=True),
    )
