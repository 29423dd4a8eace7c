"""Two-level prefix scans that avoid sending all rows of a group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, shiftright


def _with_prefix_scan(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    group_cols: Sequence[str],
    order_col: str,
    stripe_bits: int,
) -> DataFrame:
    """Add aggregates of preceding rows in a stripe (``_within``) and prior stripes (``_stripes``).

    A stripe holds the rows of a group whose ``order_col`` differs only in the lowest
    ``stripe_bits`` bits.
    """

    def agg_preceding(
        column: str, partition_by: Sequence[Column | str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    stripe_keys = [*group_cols, "_stripe"]
    df = df.withColumn("_stripe", shiftright(order_col, stripe_bits))
    totals = df.groupBy(*stripe_keys).agg(agg_func(value_col).alias("_total"))
    prefixes = totals.select(
        *stripe_keys, agg_preceding("_total", group_cols, "_stripe").alias("_stripes")
    )
    return df.withColumn(
        "_within", agg_preceding(value_col, stripe_keys, order_col)
    ).join(prefixes, stripe_keys)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order_col: str,
    stripe_bits: int,
) -> DataFrame:
    """Add the exclusive running sum of ``value_col`` per group, ordered by ``order_col``."""
    total = coalesce("_stripes", lit(0)) + coalesce("_within", lit(0))
    scanned = _with_prefix_scan(
        df, F.sum, value_col, group_cols, order_col, stripe_bits
    )
    return scanned.select(*df.columns, total.alias(output_col))


def with_running_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order_col: str,
    stripe_bits: int,
) -> DataFrame:
    """Add the exclusive running maximum of ``value_col`` per group (null for the first row)."""
    scanned = _with_prefix_scan(
        df, F.max, value_col, group_cols, order_col, stripe_bits
    )
    return scanned.select(
        *df.columns, greatest("_stripes", "_within").alias(output_col)
    )
