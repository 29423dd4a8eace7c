"""Exact similarity joins on names, blocked by postal code.

Both operators take tables of (``code_postal``, name) and deduplicate the names, so a chain with
thousands of shops is compared once. The join condition is an upper bound on the similarity,
computed with a few bitwise operations. Pairs that cannot reach the required score are pruned in
the join, and only the rest, a few per thousand at the default threshold, are scored.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from regilink.functions.similarity import (
    round_score,
    jaro_winkler,
    similarity_upper_bound,
    with_signature,
)
from regilink.operators.joins import TILE_ROWS, tiled_join
from regilink.sources.scratch import materialize

LEFT_NAME_KEY = ["code_postal", "left_name"]
RIGHT_NAME_KEY = ["code_postal", "right_name"]

# Band boundaries for the similarity upper bound. The closest-name search runs from high to low.
UPPER_BOUND_BANDS = (2.0, 0.86, 0.8, 0.75, 0.7, 0.0)


def _score_name_pairs(
    left: DataFrame, right: DataFrame, condition: Column, tile_rows: int
) -> DataFrame:
    join_inputs = with_signature(left, "left_name", "left"), with_signature(
        right, "right_name", "right"
    )
    pairs = tiled_join(*join_inputs, ["code_postal"], condition, tile_rows)
    return pairs.select(*dict.fromkeys(left.columns + right.columns)).withColumn(
        "score", jaro_winkler(col("left_name"), col("right_name"))
    )


def similar_names(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    keep: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
    only: Column | None = None,
) -> DataFrame:
    """Return non-identical name pairs within a postal code that score at least ``threshold``.

    ``keep`` lists extra columns to pass through from either side, and ``only`` is a predicate on
    those columns that filters pairs before scoring.
    """

    def select_distinct_names(df: DataFrame, key_columns: list[str]) -> DataFrame:
        return df.select(
            *key_columns, *(column for column in keep if column in df.columns)
        ).distinct()

    distinct_names = select_distinct_names(left, LEFT_NAME_KEY), select_distinct_names(
        right, RIGHT_NAME_KEY
    )
    is_candidate = similarity_upper_bound() >= threshold
    pairs = _score_name_pairs(
        *distinct_names,
        is_candidate if only is None else is_candidate & only,
        tile_rows
    )
    return pairs.filter(
        (col("score") >= threshold) & (col("left_name") != col("right_name"))
    )


def select_min_right_id(pairs: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the minimum ``right_id`` for each group."""
    return pairs.groupBy(*group_columns).agg(F.min("right_id").alias("right_id"))


def select_best_match(
    pairs: DataFrame, group_columns: Sequence[str], match_column: str
) -> DataFrame:
    """Return each group's best match and ``score``, breaking ties by lowest ``match_column``."""
    best_match = F.min(struct(-round_score(col("score")), match_column))[match_column]
    return pairs.groupBy(*group_columns).agg(
        best_match.alias(match_column), F.max("score").alias("score")
    )


def find_closest_names(
    left: DataFrame, right: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ``right_id`` and ``score`` of each ``left_name``'s best match in its postal code.

    With no fixed threshold, the search prunes by the best score so far. Pairs with the highest
    upper bounds are scored first; in lower bands, only pairs that could still reach that score are.
    """
    right_names = materialize(select_min_right_id(right, RIGHT_NAME_KEY), "names")
    null_right_id = lit(None).cast("string").alias("right_id")
    best_matches = left.select(
        *LEFT_NAME_KEY, null_right_id, lit(-1.0).alias("score")
    ).distinct()
    upper_bound = similarity_upper_bound()
    for high, low in pairwise(UPPER_BOUND_BANDS):
        unresolved = best_matches.filter(col("score") < high)
        left_names = unresolved.select(*LEFT_NAME_KEY, col("score").alias("to_beat"))
        in_band = (upper_bound >= greatest("to_beat", lit(low))) & (upper_bound < high)
        candidates = _score_name_pairs(
            left_names, right_names, in_band, tile_rows
        ).select(*best_matches.columns)
        best_matches = materialize(
            select_best_match(
                best_matches.union(candidates), LEFT_NAME_KEY, "right_id"
            ),
            "closest",
        )
    return best_matches.filter(col("score") >= 0)
