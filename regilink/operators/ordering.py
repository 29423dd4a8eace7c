"""Skew-safe window operators that avoid sorting all rows of a hot key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, row_number, spark_partition_id

from regilink.operators.joins import task_count
from regilink.sources.scratch import materialize

# Width of the time buckets that each key's rows are split into: five minutes, in microseconds.
PERIOD_MICROS = 300 * 1_000_000


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so
    the size of the largest group does not matter.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_rank(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Group keys must be non-null.

    Rows are range-partitioned regardless of group boundaries, numbered within each partition, then
    offset by the group's row count in preceding partitions. Only the per-partition counts of a
    group need to be processed in a single task.
    """
    partitioned_df = df.repartitionByRange(
        task_count(df.sparkSession), *group_by, order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    partition_keys = [*group_by, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*group_by).orderBy("_range")) - col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_before"))
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(*partition_keys).orderBy(order_by)
    )
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, rank.alias("rank")
    )


def with_earlier_max(
    df: DataFrame,
    output_column: str,
    value: Column,
    key: str,
    timestamp_micros: Column,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Add ``output_column``, the maximum ``value`` over the preceding rows with the same key.

    For a value that increases over time, this is ``lag`` ignoring nulls. Partitioning by key alone
    would put all rows of a hot key in one task, so the window runs within short time buckets. A
    second window over the per-bucket maximums carries the running maximum across buckets.
    """

    def get_preceding_max(
        partition_by: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.max("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucket_keys = [key, "_period"]
    bucketed_df = df.withColumns(
        {"_period": floor(timestamp_micros / PERIOD_MICROS), "_value": value}
    )
    prior_max_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.max("_value").alias("_value"))
        .select(*bucket_keys, get_preceding_max([key], "_period").alias("_carried"))
    )
    preceding_max = greatest(
        get_preceding_max(bucket_keys, timestamp_micros, *tie_breakers), "_carried"
    )
    return bucketed_df.join(prior_max_df, bucket_keys).select(
        *df.columns, preceding_max.alias(output_column)
    )
