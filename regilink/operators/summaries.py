"""Helpers for building summary reports."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def summary_rows(df: DataFrame, aggregate_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of global aggregates, even if the input is empty."""
    return df.agg(array(*aggregate_structs).alias("summaries")).select(
        inline("summaries")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
