"""Parquet and JSON Lines I/O. These writers never overwrite; use ``tables`` to replace data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from regilink.sources.filesystem import list_names, literal_pattern

# Spark adds this file to the output directory once every write task has committed.
COMMIT_MARKER = "_SUCCESS"


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def pin_file_splits(spark: SparkSession) -> None:
    """Make file splits deterministic across scans in this session.

    By default Spark sizes small splits by the current parallelism, which changes on executor loss.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)


def parquet_scan(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or directories. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_pattern, paths))


def parquet_sink(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a new directory as ZSTD-compressed Parquet and read them back."""
    _writer(rows).parquet(path, compression="zstd", partitionBy=list(partition_by))
    if partition_by and not any(
        "=" in name for name in list_names(rows.sparkSession, path)
    ):
        # An empty partitioned write leaves no data file for readers to infer the schema from.
        rows = rows.drop(*partition_by).limit(0)
        _writer(rows).parquet(path, mode="append", compression="zstd")
    return parquet_scan(rows.sparkSession, path, schema=rows.schema)


def json_sink(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory as UTF-8 JSON Lines, keeping nulls, and read them back."""
    _writer(rows).json(path, ignoreNullFields=False)
    return rows.sparkSession.read.json(
        literal_pattern(path), rows.schema, mode="FAILFAST"
    )
