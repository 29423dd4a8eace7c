"""Exact medians per group without loading all of a large group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, median, percentile_approx

from regilink.operators.joins import semi_join, skew_safe_join
from regilink.sources.scratch import materialize

# Groups of up to about this many rows use the built-in median directly.
LARGE_GROUP_ROWS = 200_000


def group_medians(
    df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Compute the row count (``rows``) and the exact median of each value column per ``key``.

    Keys and values must be non-null. The built-in median keeps a group's distinct values in memory,
    so large groups are first clamped to approximate percentile bounds around the median. This
    leaves few distinct values without changing the median.
    """
    accuracy = max(large_group_rows // 4, 10)
    margin = 3 / accuracy

    # A sample is enough to detect large groups, since either method gives the same median.
    sample_fraction = min(100 / large_group_rows, 1.0)
    sample_counts = df.sample(sample_fraction, seed=0).groupBy(key).count()
    large_group_keys = sample_counts.filter(
        col("count") > sample_fraction * large_group_rows
    ).select(key)

    def estimate_bounds(name: str) -> Column:
        return percentile_approx(name, [0.5 - margin, 0.5 + margin], accuracy).alias(
            f"_{name}"
        )

    def clamp_to_bounds(name: str) -> Column:
        return least(greatest(name, col(f"_{name}")[0]), col(f"_{name}")[1]).alias(name)

    if not large_group_keys.isEmpty():
        large_groups_df = semi_join(
            df, materialize(large_group_keys, "large-groups"), key
        )
        bounds_df = materialize(
            large_groups_df.groupBy(key).agg(*map(estimate_bounds, value_columns)),
            "brackets",
        )
        df = skew_safe_join(df, bounds_df, key, "left").select(
            key, *map(clamp_to_bounds, value_columns)
        )
    return df.groupBy(key).agg(
        count("*").alias("rows"), *(median(name).alias(name) for name in value_columns)
    )
