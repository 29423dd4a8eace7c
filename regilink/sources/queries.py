"""Queries on raw deliveries."""

from pyspark.sql import DataFrame, SparkSession

from regilink.dataset import Dataset
from regilink.sources import records, shards


def shard_report(spark: SparkSession, directory: str) -> DataFrame:
    """Validate each file in a delivery of association shards before ingestion."""
    return shards.shard_report(
        records.assign_chunks(Dataset(spark, directory)["rna_csv_lines"])
    )
