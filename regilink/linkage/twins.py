"""Count, rank and sample links without enumerating every pair for common names.

Records with the same postal code and cleaned name are duplicates and have the same links. Only the
smallest id in each duplicate group, its representative, is matched, and its links are weighted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from regilink.linkage.keys import DEFAULT_RULES, RECORD_KEY, MatchRules, sides
from regilink.linkage.links import LINK_KEY, explode_link_endpoints, find_scored_links
from regilink.operators.joins import semi_join, anti_join, skew_safe_join, tiled_join
from regilink.operators.ordering import top_per_group
from regilink.sources.scratch import materialize


class WeightedLinks(NamedTuple):
    """Scored ``links`` between representatives, and the ``members`` of all duplicate groups.

    The ``delegate`` column holds each member's representative. A weighted link represents
    ``siret_twins`` times ``id_rna_twins`` record-level links with the same evidence.
    """

    links: DataFrame
    members: DataFrame


def build_weighted_links(
    keys: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> WeightedLinks:
    """Match one representative per duplicate group. A record with several keys is its own group."""
    key = struct("code_postal", "name_clean")
    multi_key_id = when(F.min(key) != F.max(key), col("record_id"))
    records = keys.groupBy(*RECORD_KEY).agg(
        struct("source", F.min(key), multi_key_id).alias("look")
    )
    records = materialize(records, "records")
    groups = records.groupBy("look").agg(
        F.min("record_id").alias("delegate"), count("*").alias("twins")
    )
    members = materialize(skew_safe_join(records, groups, "look").drop("look"), "twins")
    representatives = members.filter(col("record_id") == col("delegate"))

    links = find_scored_links(
        materialize(semi_join(keys, representatives, RECORD_KEY), "match-keys"), rules
    )
    return WeightedLinks(_with_weights(links, representatives), members)


def _with_weights(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep links with both endpoints in ``groups`` and add the group size of each endpoint."""
    for id_col, side in zip(LINK_KEY, sides(groups)):
        weights = side.select("delegate", "twins").toDF(id_col, f"{id_col}_twins")
        links = skew_safe_join(links.drop(f"{id_col}_twins"), weights, id_col)
    return links


def remove_records(weighted: WeightedLinks, records: DataFrame) -> WeightedLinks:
    """Remove ``records``, recompute the weights and materialize the result.

    A removed representative's id still identifies the remaining members of its group.
    """
    members = materialize(
        anti_join(weighted.members.drop("twins"), records, RECORD_KEY), "twins"
    )
    groups = members.groupBy("source", "delegate").agg(count("*").alias("twins"))
    return WeightedLinks(
        materialize(_with_weights(weighted.links, groups), "links"), members
    )


def expand_links(weighted: WeightedLinks) -> DataFrame:
    """Expand already materialized weighted links into record-level links with their ``score``."""
    links = weighted.links.select(*LINK_KEY, "score")
    for id_col, side in zip(LINK_KEY, sides(weighted.members)):
        member_ids = side.select("delegate", "record_id").toDF(id_col, "twin")
        links = (
            tiled_join(links, member_ids, [id_col])
            .drop(id_col)
            .withColumnRenamed("twin", id_col)
        )
        links = materialize(links, "links")
    return links


def count_weighted_links(weighted: WeightedLinks) -> DataFrame:
    """Return a single row with the record-level link count in ``links``."""
    return weighted.links.agg(
        expr("zeroifnull(sum(siret_twins * id_rna_twins)) AS links")
    )


def expand_siret_links(weighted: WeightedLinks) -> DataFrame:
    """Return one row per ``siret`` and linked representative ``id_rna``, with ``id_rna_twins``."""
    links = materialize(weighted.links.withColumnRenamed("siret", "delegate"), "links")
    expanded = skew_safe_join(sides(weighted.members)[0], links, "delegate")
    return expanded.selectExpr("record_id AS siret", "id_rna", "id_rna_twins")


def _draw_smallest_sample_keys(
    links: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Return a row for each of the ``sample_size`` smallest random keys of every weighted link.

    Each record-level link has an exponentially distributed key (``ticket``), so the gaps between
    sorted keys are exponential too, with a rate equal to the number of remaining keys (Renyi,
    1953). The smallest keys can therefore be drawn without generating the rest.
    """
    weight = col("siret_twins") * col("id_rna_twins")

    def draw_gap(index: Column) -> Column:
        uniform = (
            pmod(xxhash64(lit(seed), *LINK_KEY, index), lit(2**52)) + 0.5
        ) / 2**52
        return -log(uniform) / (weight - index)

    gaps = transform(sequence(lit(0), least(weight, lit(sample_size)) - 1), draw_gap)
    sample_key = aggregate(
        F.slice("gaps", 1, col("turn") + 1), lit(0.0), lambda acc, x: acc + x
    )
    return (
        links.withColumn("gaps", gaps)
        .withColumn("turn", explode(sequence(lit(0), size("gaps") - 1)))
        .select(*links.columns, "turn", sample_key.alias("ticket"))
    )


def sample_links(
    weighted: WeightedLinks, stratum_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` links per stratum without replacement, numbered by ``draw``.

    All links in a stratum are equally likely. Draws are first assigned to weighted links, then up
    to ``sample_size`` random members are selected from each duplicate group. The draws of a link
    follow the diagonals of the cross product of its two groups, so no pair is sampled twice.
    """
    sample_keys = _draw_smallest_sample_keys(weighted.links, sample_size, seed)
    sampled = top_per_group(
        sample_keys, [stratum_col], ["ticket", *LINK_KEY, "turn"], sample_size
    )
    n_rows, n_cols = (least(f"{id_col}_twins", lit(sample_size)) for id_col in LINK_KEY)
    cell = pmod(xxhash64(lit(seed), *LINK_KEY), n_rows * n_cols) + col("turn")
    indices = cell % n_rows, (cell % n_rows + floor(cell / n_rows)) % n_cols
    ranks = (
        (index + 1).alias(f"{id_col}_rank") for id_col, index in zip(LINK_KEY, indices)
    )
    sampled = materialize(
        sampled.select(stratum_col, col("rank").alias("draw"), *LINK_KEY, *ranks),
        "draws",
    )

    group_key = ["source", "delegate"]
    members = semi_join(
        weighted.members,
        sampled.select(explode_link_endpoints()).toDF(*group_key),
        group_key,
    )
    sampled_members = top_per_group(
        members, group_key, [xxhash64(lit(seed), *RECORD_KEY), "record_id"], sample_size
    )
    for id_col, side in zip(LINK_KEY, sides(sampled_members)):
        join_key = [id_col, f"{id_col}_rank"]
        member_ids = side.select("delegate", "rank", "record_id").toDF(
            *join_key, "twin"
        )
        sampled = (
            sampled.join(member_ids, join_key)
            .drop(*join_key)
            .withColumnRenamed("twin", id_col)
        )
    return sampled
