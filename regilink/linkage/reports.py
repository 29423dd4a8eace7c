"""Diagnostic reports for inspecting the link table and tuning the matching rules."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from regilink.functions.formats import extract_siren
from regilink.functions.kernels import score_tallies
from regilink.functions.text import departement, tokens
from regilink.linkage.keys import (
    DEFAULT_RULES,
    RECORD_KEY,
    MatchRules,
    filter_by_name_length,
    sides,
)
from regilink.linkage.links import (
    LINK_KEY,
    find_first_exact_matches,
    prepare_fuzzy_side,
    explode_link_endpoints,
)
from regilink.linkage.names import LEFT_NAME_KEY, select_best_match, find_closest_names
from regilink.linkage.twins import build_weighted_links
from regilink.operators.joins import (
    anti_join,
    without_broadcast,
    skew_safe_join,
    tiled_join,
)
from regilink.operators.normalize import RNA, SIRENE, require_columns
from regilink.operators.summaries import summary_rows
from regilink.sources.scratch import materialize

# Number of histogram bins between 0 and 1 used to estimate percentiles.
SCORE_BINS = 100_000

# Name pairs are scored in batches, one pair of lists at a time. These set the approximate number
# of names per list (all from one postal code) and of lists per tile from each registry.
_NAMES_PER_LIST = 700
_LISTS_PER_TILE = 2


def find_unlinked_associations(
    rna: DataFrame, keys: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return unlinked bronze association IDs with the ``reason`` and closest candidate, if any.

    The link table is not needed: an association with no exact match is unlinked if its best fuzzy
    score is below the threshold.
    """
    establishments, associations = sides(keys)
    exact_matches = materialize(
        find_first_exact_matches(associations, establishments, rules), "exact-partners"
    )
    unmatched_keys = anti_join(
        prepare_fuzzy_side(associations, "left", rules), exact_matches, "left_id"
    )
    unmatched_keys = materialize(unmatched_keys, "unlinked-names")
    closest_names = find_closest_names(
        unmatched_keys, prepare_fuzzy_side(establishments, "right", rules)
    )
    best_matches = select_best_match(
        skew_safe_join(unmatched_keys, closest_names, LEFT_NAME_KEY),
        ["left_id"],
        "right_id",
    )

    has_postal_code = col("adrs_codepostal").isNotNull()
    reason = (
        when(~col("has_code"), "no_postal_code")
        .when(~col("has_name"), "no_name")
        .when(col("score").isNull(), "no_candidate")
        .when(col("score") < rules.threshold, "below_threshold")
    )
    rna_records = require_columns(rna, ["id"]).withColumnRenamed("id", "left_id")
    return (
        anti_join(rna_records, exact_matches, "left_id")
        .groupBy("left_id")
        .agg(
            bool_or(has_postal_code).alias("has_code"),
            bool_or(has_postal_code & col("titre").isNotNull()).alias("has_name"),
        )
        .join(best_matches, "left_id", "left")
        .filter(reason.isNotNull())
        .select("left_id", reason, "right_id", "score")
        .toDF("id_rna", "reason", "nearest_siret", "best_score")
    )


def find_ambiguous_links(links: DataFrame) -> DataFrame:
    """Return links with multiple associations per SIRET or multiple legal units per association."""
    per_siret = links.groupBy("siret").agg(count("*").alias("associations"))
    per_association = links.groupBy("id_rna").agg(
        count_distinct(extract_siren(col("siret"))).alias("legal_units")
    )
    return (
        skew_safe_join(
            skew_safe_join(links, per_siret, "siret"), per_association, "id_rna"
        )
        .filter(greatest("associations", "legal_units") > 1)
        .select(*LINK_KEY, "associations", "legal_units")
    )


def compute_link_coverage(
    establishments: DataFrame,
    associations: DataFrame,
    keys: DataFrame,
    links: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Count total, matchable, exact-linked and fuzzy-only IDs per registry and department.

    ``links`` must have the ``exact`` flag. Spanning links give the same result as the full table.
    """

    def select_departements(
        silver_df: DataFrame, source: str, id_column: str
    ) -> DataFrame:
        return silver_df.select(
            lit(source).alias("source"),
            col(id_column).alias("record_id"),
            departement(col("code_postal")).alias("departement"),
        )

    # ``exact`` is null for a matchable ID with no links.
    match_status = (
        filter_by_name_length(keys, min(rules.exact_min_length, rules.fuzzy_min_length))
        .select(*RECORD_KEY)
        .unionByName(
            links.select(explode_link_endpoints(), "exact"), allowMissingColumns=True
        )
        .groupBy(*RECORD_KEY)
        .agg(bool_or("exact").alias("exact"), lit(True).alias("matchable"))
    )
    records = select_departements(establishments, SIRENE, "siret").union(
        select_departements(associations, RNA, "id_rna")
    )
    return (
        records.distinct()
        .join(match_status, RECORD_KEY, "left")
        .groupBy("source", "departement")
        .agg(
            count("*").alias("records"),
            count("matchable").alias("matchable"),
            count_if("exact").alias("linked_exact"),
            count_if(~col("exact")).alias("linked_fuzzy_only"),
            (count("exact") / count("*")).alias("link_rate"),
        )
    )


def sweep_thresholds(
    keys: DataFrame,
    threshold_percents: Sequence[int] = (80, 85, 90, 95),
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Count links at each fuzzy threshold, using a single matching pass at the lowest one."""
    links = build_weighted_links(
        keys, replace(rules, threshold=min(threshold_percents) / 100)
    ).links
    is_siret = col("source") == SIRENE
    record_weight = when(is_siret, col("siret_twins")).otherwise(col("id_rna_twins"))

    def sum_if(values: Column, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, values)))

    per_record = (
        links.select(
            "*", explode_link_endpoints(), expr("siret_twins * id_rna_twins AS links")
        )
        .groupBy(*RECORD_KEY, record_weight.alias("twins"))
        .agg(
            sum_if(col("links"), col("exact")).alias("exact"),
            *(
                sum_if(col("links"), col("score") >= p / 100).alias(f"at_{p}")
                for p in threshold_percents
            ),
        )
    )

    def build_summary_row(percent: int) -> Column:
        link_count = col(f"at_{percent}")
        return struct(
            lit(percent).alias("threshold_percent"),
            sum_if(link_count, is_siret).alias("links"),
            sum_if(link_count - col("exact"), is_siret).alias("fuzzy_only"),
            sum_if(col("twins"), is_siret & (link_count > 0)).alias("establishments"),
            sum_if(col("twins"), ~is_siret & (link_count > 0)).alias("associations"),
        )

    return summary_rows(
        per_record, [build_summary_row(percent) for percent in threshold_percents]
    )


def _count_block_pairs(keys: DataFrame) -> DataFrame:
    """Count candidate pairs per postal code as the cross product minus identical-name pairs."""
    left_count = col("left")
    right_count = col("right")
    name_pair_count = count_if(left_count > 0) * count_if(right_count > 0) - count_if(
        least(left_count, right_count) > 0
    )
    return (
        keys.groupBy("code_postal", "name_clean")
        .agg(
            count_if(col("source") == SIRENE).alias("left"),
            count_if(col("source") == RNA).alias("right"),
        )
        .groupBy("code_postal")
        .agg(
            F.sum(left_count).alias("establishments"),
            F.sum(right_count).alias("associations"),
            (
                F.sum(left_count) * F.sum(right_count) - F.sum(left_count * right_count)
            ).alias("row_pairs"),
            name_pair_count.alias("name_pairs"),
        )
        .filter(least("establishments", "associations") > 0)
    )


def compute_block_sizes(
    keys: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the number of fuzzy comparisons per postal code and its share of the total."""
    blocks = materialize(
        _count_block_pairs(filter_by_name_length(keys, rules.fuzzy_min_length)),
        "blocks",
    )
    total_pairs = blocks.agg(F.sum(col("row_pairs").cast("double"))).scalar()
    return blocks.withColumn("share", try_divide("row_pairs", total_pairs))


def compute_score_quantiles(
    keys: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate similarity percentiles over all candidate pairs for the fuzzy rule.

    Each distinct name pair is scored once and weighted by its number of row pairs. The only
    approximation is a fixed-size histogram that represents each bin by its most frequent score.
    Pairs are never materialized as rows: each pair of name lists yields only counts per score.
    """

    def batch_names(counts: DataFrame, output_column: str) -> DataFrame:
        batch_counts = counts.groupBy("code_postal").agg(
            ceil(count("*") / _NAMES_PER_LIST).alias("lists")
        )
        return materialize(
            skew_safe_join(counts, without_broadcast(batch_counts), "code_postal")
            .groupBy("code_postal", pmod(xxhash64("name_clean"), col("lists")))
            .agg(collect_list(struct("name_clean", "count")).alias(output_column))
            .select("code_postal", output_column),
            "name-lists",
        )

    names = filter_by_name_length(keys, rules.fuzzy_min_length)
    names = materialize(
        names.groupBy("source", "code_postal", "name_clean").count(), "names"
    )
    left, right = map(batch_names, sides(names), ("left", "right"))
    histogram = (
        tiled_join(left, right, ["code_postal"], lit(True), _LISTS_PER_TILE)
        .select("left", "right")
        .mapInArrow(score_tallies, "score double, pairs long")
        # Exclude identical names, which are the only pairs that score 1.
        .filter(col("score") < 1)
        .groupBy("score")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy(F.round(col("score") * SCORE_BINS))
        .agg(
            expr("max(struct(pairs, score)).score AS score"),
            F.sum("pairs").alias("pairs"),
        )
        .withColumn("so_far", F.sum("pairs").over(Window.orderBy("score")))
        .withColumn(
            "percent", 100.0 * col("so_far") / F.sum("pairs").over(Window.partitionBy())
        )
    )

    def build_summary_row(percentile: int) -> Column:
        return struct(
            lit(percentile).alias("percent"),
            zeroifnull(F.sum("pairs")).alias("pairs"),
            F.min(when(col("percent") >= percentile, col("score"))).alias("score"),
        )

    return summary_rows(
        histogram, [build_summary_row(percentile) for percentile in percentiles]
    )


def find_stopword_candidates(
    keys: DataFrame, min_share: float = 0.005, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return tokens in at least ``min_share`` of a registry's names, with department counts."""
    registry_totals = broadcast(keys.groupBy("source").agg(count("*").alias("total")))
    return (
        keys.select(
            "source",
            "departement",
            explode(array_distinct(tokens(col("name")))).alias("token"),
        )
        .groupBy("source", "token")
        .agg(
            count("*").alias("names"),
            count_distinct("departement").alias("departements"),
        )
        .join(registry_totals, "source")
        .select(
            "source",
            "token",
            "names",
            (col("names") / col("total")).alias("share"),
            "departements",
            col("token")
            .isin([word.lower() for word in rules.stopwords])
            .alias("is_stopword"),
        )
        .filter(col("share") >= min_share)
    )
