"""Tables partitioned by hash bucket, so that key lookups scan only a few files.

Partition directories are named ``bucket_of_<count>=<number>``. Spark exposes this as a partition
column, whose name gives readers the bucket count used at write time.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, substring

from regilink.operators.joins import task_count
from regilink.sources.files import parquet_sink

_COLUMN_PREFIX = "bucket_of_"

# Bounds the list of bucket IDs that a lookup collects to the driver.
MAX_BUCKETS = 4_096


def without_bucket(df: DataFrame) -> DataFrame:
    """Drop the bucket partition column, if present."""
    return df.drop(*(name for name in df.columns if name.startswith(_COLUMN_PREFIX)))


class Buckets(NamedTuple):
    """A bucketing spec that hashes ``column``, or its prefix of length ``characters``."""

    column: str
    characters: int | None = None

    def _number(self, num_buckets: int) -> Column:
        key = (
            substring(self.column, 1, self.characters)
            if self.characters
            else self.column
        )
        return pmod(F.hash(key), lit(num_buckets))

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` to a new directory, sorted within each bucket, and read it back.

        The bucket count follows the session's task count. Large buckets are split across tasks.
        """
        num_buckets = min(task_count(df.sparkSession), MAX_BUCKETS)
        bucket = f"{_COLUMN_PREFIX}{num_buckets}"
        bucketed = df.withColumn(bucket, self._number(num_buckets)).hint(
            "rebalance", bucket
        )
        return parquet_sink(
            bucketed.sortWithinPartitions(bucket, self.column), path, [bucket]
        )

    def around(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune ``df`` to the partitions that may contain ``keys``. Other buckets are not scanned.

        Unbucketed tables and rows merged since the bucketed write are exempt from bucket pruning.
        """
        bucket = next(
            (name for name in df.columns if name.startswith(_COLUMN_PREFIX)), None
        )
        if bucket is None:
            return df
        bucket_id = self._number(int(bucket.removeprefix(_COLUMN_PREFIX)))
        key_stats = keys.agg(
            collect_set(bucket_id), F.min(self.column), F.max(self.column)
        )
        bucket_ids, min_key, max_key = key_stats.first()
        df = df.filter(col(bucket).isin(bucket_ids) | col(bucket).isNull()).drop(bucket)
        # Files are sorted, so predicate pushdown skips row groups and pages outside the key range.
        return (
            df
            if self.characters
            else df.filter(col(self.column).between(min_key, max_key))
        )


BY_SIRET = Buckets("siret")
BY_TEXT = Buckets("text_id")
BY_TOKEN = Buckets("token")

# Supports prefix lookups as well as exact token lookups.
BY_INITIAL = Buckets("token", characters=1)
