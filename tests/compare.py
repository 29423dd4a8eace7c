"""Helpers for comparing Spark results with expected rows and running the reference SQL."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from regilink.statements import load_statements

STATEMENTS = load_statements()


def _comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    return value


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(
        map(_comparable, collect_dicts(rows) if isinstance(rows, DataFrame) else rows)
    )


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run SQL text or a named statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(STATEMENTS.get(sql, sql)).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    assert to_multiset(df) == to_multiset(expected)
    assert not expected or df.columns == list(expected[0])


def plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _max_exchange_rows(df: DataFrame, node_name: str, metric: str) -> int:
    def iter_row_counts(node):
        name = node.nodeName()
        if name == node_name:
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df = df.select("*")
    df.toArrow()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan()), default=0)


def largest_broadcast(df: DataFrame) -> int:
    """Execute a DataFrame and return the row count of its largest broadcast."""
    return _max_exchange_rows(df, "BroadcastExchange", "numOutputRows")


def largest_shuffle(df: DataFrame) -> int:
    """Execute a DataFrame and return the row count of its largest shuffle."""
    return _max_exchange_rows(df, "Exchange", "shuffleRecordsWritten")
