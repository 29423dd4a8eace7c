"""Structured searches defined by a table of clauses, which may mix any clause kinds.

A row has a ``search``, a ``group``, a ``kind``, ``tokens``, and optionally a ``field``, a
``distance`` and ``negated``. A document matches a group if it matches all of its positive clauses
and none of the negated ones. A search returns the union of its groups' matches.

===========  ==========================================================================
``word``     all tokens, in any position
``phrase``   consecutive tokens; with a ``field``, equivalent to the kind ``field``
``prefix``   consecutive tokens, with the last matched as a prefix
``initial``  consecutive tokens at the start of a field
``near``     all tokens in one field, with at most ``distance`` tokens between them
===========  ==========================================================================

Setting ``field`` restricts a clause of any kind to that field. A clause with no tokens, or with an
unknown kind or field, matches nothing. A group with only negated clauses also matches nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    sha1,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from regilink.functions.text import tokens
from regilink.search.forms import (
    DEFAULT_NEAR_DISTANCE,
    FIELD,
    INITIAL,
    NEAR,
    PHRASE,
    PREFIX,
)
from regilink.search.index import SearchIndex
from regilink.search.matching import anchors, candidate_sirets, clause_holds
from regilink.sources.scratch import materialize

WORD = "word"


def _search_terms() -> Column:
    """Build a clause's substrings to find in joined tokens. The two-space default never matches."""

    def build_term(words: Column, start: str = "", end: str = " ") -> Column:
        return concat(lit(f"{start} "), array_join(words, " "), lit(end))

    kind, words = col("kind"), col("words")
    terms = (
        when(kind == WORD, transform(words, lambda word: build_term(array(word))))
        .when(kind == NEAR, transform("tokens", lambda item: build_term(tokens(item))))
        .when(kind.isin(PHRASE, FIELD), array(build_term(words)))
        .when(kind == PREFIX, array(build_term(words, end="")))
        .when(kind == INITIAL, array(build_term(words, start="^")))
    )
    return coalesce(when(array_size(words) > 0, terms), lit(["  "]))


def _group_clauses(clauses: DataFrame) -> DataFrame:
    """Collect the clauses of each group. Groups with identical clauses share a ``branch_id``."""
    distance = coalesce(col("distance").cast("double"), lit(DEFAULT_NEAR_DISTANCE))
    clause = struct(
        col("negated").eqNullSafe(True).alias("negated"),
        when(col("kind") == NEAR, greatest(distance, lit(0))).alias("distance"),
        "field",
        _search_terms().alias("needles"),
    )
    return (
        clauses.withColumn("words", tokens(array_join("tokens", " ")))
        .groupBy("search", "group")
        .agg(sort_array(collect_set(clause)).alias("clauses"))
        .withColumn("branch_id", unhex(sha1(to_json("clauses"))))
    )


def _match_groups(candidates: DataFrame) -> DataFrame:
    """Return ``search``, ``siret`` and matched ``groups`` for rows where any document matches."""

    def matches_group(document: Column, group: Column) -> Column:
        def satisfies_clause(clause: Column) -> Column:
            matches = clause_holds(
                document, clause["needles"], clause["field"], clause["distance"]
            )
            return matches.eqNullSafe(True) != clause["negated"]

        return forall(group["clauses"], satisfies_clause)

    matched = F.filter(
        "branches",
        lambda group: exists("documents", lambda doc: matches_group(doc, group)),
    )
    # Drop unmatched rows via explode, since a row filter would evaluate the groups twice.
    non_empty = F.filter(array(matched["group"]), lambda groups: array_size(groups) > 0)
    matches_df = candidates.select(
        "searches", "siret", explode(non_empty).alias("groups")
    )
    return matches_df.select(inline("searches"), "siret", "groups")


def search_clauses(index: SearchIndex, clauses: DataFrame) -> DataFrame:
    """Return each matching ``search`` and ``siret`` pair with its sorted ``matched_groups``.

    Only the postings of a group's rarest required token are read.
    """
    groups = materialize(_group_clauses(clauses), "searches")
    required_terms = F.filter("clauses", lambda clause: ~clause["negated"])["needles"]
    and_shape = array_join(array_repeat(lit("_"), array_size(required_terms)), "&")
    branches = groups.select("branch_id", "clauses").distinct()
    conjunctions = branches.withColumns(
        {"operands": required_terms, "shape": and_shape}
    )
    anchor_tokens = materialize(anchors(conjunctions, index.vocabulary), "anchors")

    searches = groups.select(
        "search", "branch_id", struct("group", "clauses").alias("branch")
    )
    complete_df, partial_df = map(
        _match_groups, candidate_sirets(index, searches, anchor_tokens)
    )
    merged_df = partial_df.groupBy("search", "siret").agg(
        array_distinct(flatten(collect_set("groups"))).alias("groups")
    )
    return complete_df.unionByName(merged_df).select(
        "search", "siret", sort_array(array_compact("groups")).alias("matched_groups")
    )
