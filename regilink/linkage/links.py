"""Exact and fuzzy matching joins, and the link table that they produce."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    create_map,
    explode,
    lit,
    when,
)

from regilink.functions.text import significant_tokens
from regilink.linkage.keys import (
    DEFAULT_RULES,
    RECORD_KEY,
    MatchRules,
    union_registries,
    filter_by_name_length,
    sides,
    materialize_match_keys,
)
from regilink.linkage.names import (
    LEFT_NAME_KEY,
    RIGHT_NAME_KEY,
    similar_names,
    select_min_right_id,
)
from regilink.operators.joins import find_skewed_keys, skew_safe_join, tiled_join
from regilink.operators.normalize import RNA, SIRENE
from regilink.operators.summaries import union_by_name
from regilink.sources.scratch import materialize
from regilink.threads import run_concurrently

log = logging.getLogger(__name__)

LINK_KEY = ["siret", "id_rna"]

_EXACT_JOIN_KEY = ["departement", "name_clean"]


def _prepare_exact_side(keys: DataFrame, side: str, rules: MatchRules) -> DataFrame:
    eligible_keys = filter_by_name_length(keys, rules.exact_min_length)
    return eligible_keys.select(*_EXACT_JOIN_KEY, col("record_id").alias(f"{side}_id"))


def prepare_fuzzy_side(keys: DataFrame, side: str, rules: MatchRules) -> DataFrame:
    """Select keys eligible for fuzzy matching: ``code_postal``, ``<side>_name``, ``<side>_id``."""
    return filter_by_name_length(keys, rules.fuzzy_min_length).select(
        "code_postal",
        col("name_clean").alias(f"{side}_name"),
        col("record_id").alias(f"{side}_id"),
    )


def exact_name_join(
    left: DataFrame, right: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``left_id`` and ``right_id`` for each key pair that satisfies the exact rule."""
    join_inputs = _prepare_exact_side(left, "left", rules), _prepare_exact_side(
        right, "right", rules
    )
    return tiled_join(*join_inputs, _EXACT_JOIN_KEY).select("left_id", "right_id")


def fuzzy_name_join(
    left: DataFrame,
    right: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    ascending: bool = False,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``score`` for key pairs that satisfy the fuzzy rule.

    With ``ascending``, a name pair is scored only if its minimum left ID is less than its maximum
    right ID.
    """
    has_skew = find_skewed_keys(left, right, ["code_postal", "name_clean"]) is not None
    left = prepare_fuzzy_side(left, "left", rules)
    right = prepare_fuzzy_side(right, "right", rules)
    if ascending:
        min_left_ids = left.groupBy(*LEFT_NAME_KEY).agg(F.min("left_id").alias("first"))
        max_right_ids = right.groupBy(*RIGHT_NAME_KEY).agg(
            F.max("right_id").alias("last")
        )
        has_ascending_pair = col("first") < col("last")
        name_pairs = similar_names(
            min_left_ids,
            max_right_ids,
            rules.threshold,
            ["first", "last"],
            only=has_ascending_pair,
        )
    else:
        name_pairs = similar_names(left, right, rules.threshold)
    matches = name_pairs.join(right, RIGHT_NAME_KEY)
    if has_skew:
        # With skewed keys, one name pair fans out to too many ID pairs for a single task.
        pairs = tiled_join(left, materialize(matches, "similar-names"), LEFT_NAME_KEY)
    else:
        pairs = matches.join(left, LEFT_NAME_KEY)
    return pairs.select("left_id", "right_id", "score")


def find_first_exact_matches(
    left: DataFrame, right: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return each left key's ``left_id`` with the minimum ``right_id`` of its exact matches."""
    min_right_ids = select_min_right_id(
        _prepare_exact_side(right, "right", rules), _EXACT_JOIN_KEY
    )
    matches = skew_safe_join(
        _prepare_exact_side(left, "left", rules), min_right_ids, _EXACT_JOIN_KEY
    )
    return matches.select("left_id", "right_id")


def first_links(
    establishments: DataFrame,
    associations: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Link two sets of match keys, keeping only the minimum association ID for each SIRET.

    The gold tables need only this link. Each name is reduced to its minimum association ID before
    joining, so the cost stays linear even when a common name makes the full link table quadratic.
    """
    left = prepare_fuzzy_side(establishments, "left", rules)
    right = select_min_right_id(
        prepare_fuzzy_side(associations, "right", rules), RIGHT_NAME_KEY
    )
    name_pairs = similar_names(left, right, rules.threshold, keep=["right_id"])
    fuzzy_matches = skew_safe_join(
        left, select_min_right_id(name_pairs, LEFT_NAME_KEY), LEFT_NAME_KEY
    )
    exact_matches = find_first_exact_matches(establishments, associations, rules)
    return _as_links(
        select_min_right_id(
            exact_matches.unionByName(fuzzy_matches.drop(*LEFT_NAME_KEY)), ["left_id"]
        )
    )


def spanning_links(keys: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Return a subset of links with the same connected components as the full link table.

    Each link has an ``exact`` flag, and every record matched by a rule appears under that rule.
    When a name pair links two groups of records all-to-all, only the links of each group's minimum
    ID are kept, so the output scales with records and name pairs rather than with record pairs.
    """
    establishments, associations = sides(keys)
    left = prepare_fuzzy_side(establishments, "left", rules)
    right = prepare_fuzzy_side(associations, "right", rules)
    id_columns = ["left_id", "right_id"]
    min_left_id = F.min("left_id").alias("left_id")
    representatives = left.groupBy(*LEFT_NAME_KEY).agg(
        min_left_id
    ), select_min_right_id(right, RIGHT_NAME_KEY)
    name_pairs = materialize(
        similar_names(*representatives, rules.threshold, keep=id_columns),
        "similar-names",
    )
    matches_by_rule = {
        True: [
            find_first_exact_matches(establishments, associations, rules),
            find_first_exact_matches(associations, establishments, rules).toDF(
                "right_id", "left_id"
            ),
        ],
        False: [
            name_pairs,
            skew_safe_join(
                left, select_min_right_id(name_pairs, LEFT_NAME_KEY), LEFT_NAME_KEY
            ),
            skew_safe_join(
                right,
                name_pairs.groupBy(*RIGHT_NAME_KEY).agg(min_left_id),
                RIGHT_NAME_KEY,
            ),
        ],
    }
    flagged_matches = (
        pairs.select(*id_columns, lit(is_exact).alias("exact"))
        for is_exact in matches_by_rule
        for pairs in matches_by_rule[is_exact]
    )
    return _as_links(union_by_name(flagged_matches))


def union_links(exact_matches: DataFrame, fuzzy_matches: DataFrame) -> DataFrame:
    """Merge exact and fuzzy matches into one row per ID pair, with match details.

    ``exact`` flags an exact match and ``fuzzy_score`` is the highest fuzzy similarity, if any.
    Duplicate IDs can satisfy both rules. ``score`` is 1 for an exact match and the fuzzy score
    otherwise, and ``method`` records which rule produced it.
    """
    return (
        exact_matches.unionByName(fuzzy_matches, allowMissingColumns=True)
        .groupBy("left_id", "right_id")
        .agg(
            bool_or(col("score").isNull()).alias("exact"),
            F.max("score").alias("fuzzy_score"),
        )
        .withColumns(
            {
                "score": when(col("exact"), 1.0).otherwise(col("fuzzy_score")),
                "method": when(col("exact"), "exact").otherwise("fuzzy"),
            }
        )
    )


def _as_links(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed({"left_id": "siret", "right_id": "id_rna"})


def _apply_match_rules(
    left: DataFrame, right: DataFrame, rules: MatchRules
) -> DataFrame:
    join_tasks = [
        partial(join_fn, left, right, rules)
        for join_fn in (exact_name_join, fuzzy_name_join)
    ]
    return union_links(*run_concurrently(left.sparkSession, join_tasks))


def deduplicate_links(pairs: DataFrame) -> DataFrame:
    """Convert (``left_id``, ``right_id``) pairs to distinct (``siret``, ``id_rna``) links."""
    return _as_links(pairs).select(*LINK_KEY).distinct()


def find_exact_links(keys: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Return the exact links between the match keys of the two registries."""
    return deduplicate_links(exact_name_join(*sides(keys), rules))


def find_fuzzy_links(keys: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Return the fuzzy links between the two registries, each with its highest score."""
    pairs = _as_links(fuzzy_name_join(*sides(keys), rules))
    return pairs.groupBy(*LINK_KEY).agg(F.max("score").alias("score"))


def find_scored_links(keys: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Return all links between the two registries, with match details from :func:`union_links`."""
    return _as_links(_apply_match_rules(*sides(keys), rules))


def link_registries(
    establishments: DataFrame,
    associations: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the many-to-many link table (``siret``, ``id_rna``) from two silver tables."""
    keys = materialize_match_keys(union_registries(establishments, associations), rules)
    return find_scored_links(keys, rules).select(*LINK_KEY)


def explode_link_endpoints() -> Column:
    """Explode each link into two rows, with the ``source`` and ``record_id`` of each endpoint."""
    endpoints = create_map(lit(SIRENE), "siret", lit(RNA), "id_rna")
    return explode(endpoints).alias(*RECORD_KEY)


def log_link_count(links: DataFrame) -> None:
    """Log the row count of a persisted link table."""
    log.info("The link table holds %d links", links.count())


def find_duplicate_records(
    keys: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Self-join a registry to find likely duplicates, as pairs ``id_a < id_b`` with a ``score``."""
    fuzzy_matches = fuzzy_name_join(keys, keys, rules, ascending=True)
    return (
        union_links(exact_name_join(keys, keys, rules), fuzzy_matches)
        .filter(col("left_id") < col("right_id"))
        .select(col("left_id").alias("id_a"), col("right_id").alias("id_b"), "score")
    )


def find_normalized_name_links(
    keys: DataFrame, links: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return exact links after normalizing accents, punctuation and word order.

    ``already_linked`` indicates whether the pair exists in ``links``.
    """
    normalized_name = array_join(significant_tokens(col("name"), rules.stopwords), " ")
    normalized_keys = keys.select(
        "source", "record_id", "departement", normalized_name.alias("name_clean")
    )
    existing_links = links.select(*LINK_KEY, lit(True).alias("already_linked"))
    return (
        find_exact_links(materialize(normalized_keys, "folded-keys"), rules)
        .join(existing_links, LINK_KEY, "left")
        .fillna(False, ["already_linked"])
    )
