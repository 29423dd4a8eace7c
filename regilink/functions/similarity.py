"""Name similarity, and a cheap upper bound that lets a join reject pairs without scoring them."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    arrow_udf,
    expr,
    lit,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType

from regilink.functions import kernels

# Scores that agree to this many decimals count as tied.
SCORE_DECIMALS = 9


def jaro_winkler(left: Column, right: Column) -> Column:
    """Jaro-Winkler similarity on UTF-8 bytes; 0 if either text is empty or null.

    The function is declared non-deterministic only so that a query that both filters on the score
    and returns it computes it once.
    """
    return arrow_udf(kernels.jaro_winkler_scores, DoubleType()).asNondeterministic()(
        left, right
    )


def round_score(score: Column) -> Column:
    """A score as it is used for ranking, with floating-point noise removed."""
    return F.round(score, SCORE_DECIMALS)


def jaccard(left: Column, right: Column) -> Column:
    """Shared elements over all elements of two arrays without repeats; null if there are none."""
    shared = array_size(array_intersect(left, right))
    return try_divide(shared, array_size(left) + array_size(right) - shared)


def minhash_bands(members: Column, bands: int, rows_per_band: int) -> Column:
    """Locality-sensitive keys of a non-empty array: similar arrays share at least one."""

    def band_keys(hashes: pa.Array) -> pa.Array:
        return kernels.minhash_band_keys(hashes, bands, rows_per_band)

    hashes = transform(members, lambda member: xxhash64(member))
    return arrow_udf(band_keys, ArrayType(LongType())).asNondeterministic()(hashes)


def with_signature(rows: DataFrame, text: str, side: str) -> DataFrame:
    """Add the numbers by which :func:`similarity_ceiling` judges a text, named ``<side>_...``.

    They are made non-nullable, which spares the join a null check for each in every comparison.
    """
    schema = ", ".join(
        f"{name} {kind}" for name, kind in kernels.SIGNATURE_FIELDS.items()
    )
    signature = arrow_udf(kernels.byte_signatures, schema).asNondeterministic()(text)
    parts = (
        f"coalesce(_signature.{name}, 0) AS {side}_{name}"
        for name in kernels.SIGNATURE_FIELDS
    )
    return rows.withColumn("_signature", signature).selectExpr(*rows.columns, *parts)


def similarity_upper_bound() -> Column:
    """A value that the similarity of the signatures ``left`` and ``right`` cannot exceed.

    Two texts cannot match more bytes than they have in common, whatever their order. The tallies
    bound that number with two bit counts; the ceiling is the score of that many matches without
    transpositions, given the texts' real common prefix, plus a little for floating-point error.
    """
    matches = expr(
        "bit_count(left_low & right_low) + bit_count(left_high & right_high)"
        " + least(left_rest, right_rest)"
    )
    unmatched_shares = 2 - matches * expr("left_per_byte + right_per_byte")

    def penalty(prefix: int) -> float:
        return (1 - prefix * kernels.PREFIX_WEIGHT) / 3

    difference = expr("left_head ^ right_head")
    weight = lit(penalty(kernels.PREFIX_BYTES))
    for tail, prefix in enumerate(reversed(range(kernels.PREFIX_BYTES))):
        weight = when(difference >= 256**tail, penalty(prefix)).otherwise(weight)
    return (1 + 10.0 ** (1 - SCORE_DECIMALS)) - unmatched_shares * weight
