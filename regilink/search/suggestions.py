"""Search suggestions: prefix autocomplete and spelling correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
)

from regilink.functions.text import tokens
from regilink.operators.joins import semi_join, anti_join, task_count, tiled_join
from regilink.operators.ordering import top_per_group
from regilink.search.forms import is_plain
from regilink.sources.scratch import materialize

MIN_PREFIX_LENGTH = 2
MAX_EDITS = 2

# Tokens up to this length are blocked on deletion keys, longer ones on segment keys.
_SHORT_WORD = 11


def _name_tokens(vocabulary: DataFrame) -> DataFrame:
    name_vocabulary = vocabulary.filter(col("name_documents") > 0)
    return name_vocabulary.select("token", col("name_documents").alias("documents"))


def search_completions(vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` name tokens for each prefix, ranked by document frequency."""
    length = F.length("token")
    prefixes = (
        _name_tokens(vocabulary)
        .filter(length >= MIN_PREFIX_LENGTH)
        .withColumn("typed", explode(sequence(lit(MIN_PREFIX_LENGTH), length)))
        .select(left(col("token"), col("typed")).alias("prefix"), "token", "documents")
    )
    top_completions = top_per_group(
        prefixes, ["prefix"], [desc("documents"), "token"], k
    )
    return top_completions.select("prefix", "rank", "token", "documents")


def explode_query_tokens(requests: DataFrame) -> DataFrame:
    """Explode each plain-query request into one row per distinct ``token``."""
    token = explode(array_distinct(tokens(col("q")))).alias("token")
    return requests.filter(is_plain(col("q"))).select(token)


def _with_deletion_keys(df: DataFrame, token_col: str) -> DataFrame:
    """Generate blocking keys by deleting up to two characters, so similar tokens share a key."""
    keyed = df.withColumns({"key": col(token_col), "at": F.length(token_col) + 1})
    for _ in range(MAX_EDITS):
        pos, key = col("at"), col("key")
        delete_positions = sequence(lit(0), greatest(pos - 1, lit(0)))
        keyed = keyed.withColumn("at", explode(delete_positions)).withColumn(
            "key", when(pos == 0, key).otherwise(overlay(key, lit(""), pos, 1))
        )
    return keyed.drop("at")


def _with_segment_keys(df: DataFrame, token_col: str, slack: int) -> DataFrame:
    """Generate blocking keys for long tokens by splitting them into three segments.

    Two edits leave at least one segment intact, shifted by at most two positions. The keys cover
    every segment that could be shared with a token within ``slack`` edits.
    """
    shifts = sequence(lit(-slack), lit(slack))
    length = F.length(token_col) + col("growth")
    width = floor(length / (MAX_EDITS + 1)).cast("int")
    start = col("part") * width + col("shift") + 1
    key = concat_ws(" ", length, "part", substring(token_col, start, width))
    return (
        df.withColumn("growth", explode(shifts))
        .withColumn("shift", explode(shifts))
        .withColumn("part", explode(sequence(lit(0), lit(MAX_EDITS))))
        .filter((length > _SHORT_WORD) & (start > 0))
        .select(*df.columns, key.alias("key"))
    )


def _with_blocking_keys(df: DataFrame, token_col: str, slack: int) -> DataFrame:
    short = df.filter(F.length(token_col) <= _SHORT_WORD + slack)
    long = df.filter(F.length(token_col) > _SHORT_WORD - slack)
    return _with_deletion_keys(short, token_col).unionByName(
        _with_segment_keys(long, token_col, slack)
    )


def _edit_distance() -> Column:
    """Return the Levenshtein distance from ``token`` to ``suggestion``, or -1 above the limit."""
    return levenshtein("token", "suggestion", MAX_EDITS)


def search_corrections(vocabulary: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary query token with its closest name token, if there is one.

    Ties are broken by highest document frequency. Only tokens that share a blocking key are
    compared, and the keys guarantee that no match within two edits is missed.
    """
    num_partitions = task_count(vocabulary.sparkSession)
    vocabulary = materialize(
        vocabulary.repartition(num_partitions, "token"), "vocabulary"
    )
    unmatched = anti_join(
        explode_query_tokens(requests.select("request_id", "q").distinct()),
        vocabulary,
        "token",
    )
    unknown = materialize(
        unmatched.groupBy("token").agg(count("*").alias("requests")), "unknown"
    )
    query_keys = _with_blocking_keys(unknown.select("token"), "token", slack=0)
    candidates = _with_blocking_keys(
        _name_tokens(vocabulary).toDF("suggestion", "documents"),
        "suggestion",
        MAX_EDITS,
    )
    candidates = materialize(semi_join(candidates, query_keys, "key"), "close-words")
    sort_key = struct(
        _edit_distance().alias("distance"), -col("documents"), "suggestion"
    )
    best_matches = (
        tiled_join(query_keys, candidates, ["key"], _edit_distance() >= 0)
        .groupBy("token")
        .agg(F.min(sort_key).alias("best"))
    )
    return unknown.join(best_matches, "token", "left").select(
        "token", "requests", "best.suggestion", "best.distance"
    )
