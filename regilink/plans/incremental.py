"""Incremental table updates from a change feed or a file delivery.

Only changed records are matched, enriched, indexed and written. Every step is idempotent, so an
interrupted run can be safely retried. ``changes`` is always a materialized result of
:func:`regilink.operators.changes.get_latest_updates`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    lit,
    sort_array,
    struct,
    when,
)

from regilink.functions.labels import association_flag
from regilink.linkage.keys import (
    DEFAULT_RULES,
    MatchRules,
    build_incremental_keys,
    select_named_records,
    materialize_match_keys,
)
from regilink.linkage.links import LINK_KEY, link_registries, find_scored_links
from regilink.operators import gold
from regilink.operators.changes import (
    apply_count_deltas,
    get_latest_updates,
    drop_deleted_records,
)
from regilink.operators.joins import (
    semi_join,
    anti_join,
    without_broadcast,
    without_broadcast_if_large,
    skew_safe_join,
)
from regilink.operators.normalize import RNA, normalize_associations, require_columns
from regilink.operators.ordering import top_per_group
from regilink.plans.lake import SEARCH_TABLES, Lake
from regilink.plans.refresh import digest
from regilink.search import index
from regilink.sources.scratch import materialize, scratch_scope
from regilink.sources.shards import read_delivery, shard_lines
from regilink.sources.tables import Table


def upsert_establishments(lake: Lake, changes: DataFrame) -> None:
    """Upsert exactly one silver row per changed SIRET and remove deleted establishments."""
    lake["sirene_silver"].merge(drop_deleted_records(changes), cleared=changes)


def match_changes(
    changes: DataFrame, association_keys: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match the new versions of the changed establishments and return the materialized links."""
    match_keys = build_incremental_keys(
        drop_deleted_records(changes), association_keys, rules
    )
    return materialize(find_scored_links(match_keys, rules).select(*LINK_KEY), "links")


def relink(lake: Lake, changes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the changed establishments' links and return those ``added`` and ``removed``."""
    links_table = lake["rna_sirene_mapping"]
    old_links = links_table.read().join(
        without_broadcast_if_large(changes), "siret", "left_semi"
    )
    links_table.merge(links, cleared=changes)
    return _diff_links(old_links, links)


def _diff_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    net_change = F.sum("sign")
    return (
        new_links.withColumn("sign", lit(1))
        .unionByName(old_links.withColumn("sign", lit(-1)))
        .groupBy(*LINK_KEY)
        .agg(
            when(net_change > 0, "added")
            .when(net_change < 0, "removed")
            .alias("change")
        )
        .filter(col("change").isNotNull())
    )


def upsert_golden_record(lake: Lake, changes: DataFrame, links: DataFrame) -> DataFrame:
    """Enrich the changed establishments using their new links, then upsert and return the rows."""
    establishments = drop_deleted_records(changes)
    addresses = semi_join(lake["ban_silver"].read(), establishments, "code_postal")
    golden_records = materialize(
        gold.golden_record(establishments, links, addresses), "golden"
    )
    lake["golden_record"].merge(golden_records, cleared=changes)
    return golden_records


def update_search_index(
    lake: Lake, changes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Reindex the changed SIRETs and return the document frequency changes by token and field."""
    search_view, postings, vocabulary = (lake[name] for name in SEARCH_TABLES)
    old_docs = search_view.read().join(
        without_broadcast_if_large(changes), "siret", "left_semi"
    )
    new_docs = materialize(index.tokenised(documents), "documents")

    # Merge the documents last. The tag does not change until then, so a retry starts from the
    # same counts as the failed attempt instead of applying the deltas twice.
    tag = digest(search_view.latest().tag)
    old_vocabulary = vocabulary.read(without=tag)
    counts = apply_count_deltas(
        old_vocabulary, "token", index.vocabulary(new_docs), index.vocabulary(old_docs)
    )
    new_vocabulary = vocabulary.replace(counts.filter(col("documents") > 0), tag)
    postings.merge(index.postings(new_docs), cleared=changes)
    search_view.merge(new_docs, cleared=changes, tag=tag)
    return _document_frequency_changes(old_vocabulary, new_vocabulary)


def _document_frequency_changes(
    old_vocabulary: DataFrame, new_vocabulary: DataFrame
) -> DataFrame:
    def unpivot_frequencies(vocabulary: DataFrame, value_column: str) -> DataFrame:
        renamed_df = vocabulary.withColumnsRenamed(
            {f"{field}_documents": field for field in index.FIELDS}
        )
        return renamed_df.unpivot("token", list(index.FIELDS), "field", value_column)

    return (
        unpivot_frequencies(old_vocabulary, "documents_before")
        .join(
            unpivot_frequencies(new_vocabulary, "documents_after"),
            ["token", "field"],
            "full",
        )
        .fillna(0)
        .filter(col("documents_before") != col("documents_after"))
    )


def apply_changes(lake: Lake, updates: DataFrame) -> None:
    """Apply a change feed batch to the silver, link, gold, statistics and search index tables.

    The last applied update is tracked per SIRET, so late-arriving updates with an earlier effective
    time are ignored. Changes are matched with the rules that produced the stored links; changing
    the rules requires a full rematch.
    """
    applied_updates = lake["applied_updates"]
    rules = lake.rules()
    sequence_key = struct("changed_at", "update_id")
    with scratch_scope(lake.spark):
        changes = get_latest_updates(updates)
        if applied_updates.latest():
            last_applied_df = applied_updates.read().select(
                "siret", sequence_key.alias("applied")
            )
            is_newer = col("applied").isNull() | (sequence_key > col("applied"))
            changes = (
                changes.join(without_broadcast(last_applied_df), "siret", "left")
                .filter(is_newer)
                .drop("applied")
            )
        changes = materialize(changes, "changes")
        association_keys = materialize_match_keys(
            select_named_records(lake["rna_silver"].read(), RNA), rules
        )
        links = match_changes(changes, association_keys, rules)

        upsert_establishments(lake, changes)
        relink(lake, changes, links)
        golden_records = upsert_golden_record(lake, changes, links)
        lake["stats_view"].replace(gold.postal_stats(lake["golden_record"].read()))
        update_search_index(lake, changes, index.search_documents(golden_records))
        applied_updates.merge(changes.select("siret", "changed_at", "update_id"))


def ingest_delivery(lake: Lake, delivery_dir: str) -> DataFrame:
    """Load a directory of association shards into bronze, quarantining unreadable input."""
    with scratch_scope(lake.spark):
        delivery = read_delivery(shard_lines(lake.spark, delivery_dir))
        lake["rejected_shards"].replace(delivery.rejects)
        return lake["rna_delivery"].replace(delivery.records)


def get_latest_associations(rna: DataFrame) -> DataFrame:
    """Return the latest row per association ID by ``maj_time``, treating null as oldest."""
    tie_breakers = ["titre", "adrs_codepostal", "adrs_libcommune", *rna.columns]
    order_by = [desc_nulls_last("maj_time"), *tie_breakers]
    return top_per_group(require_columns(rna, ["id"]), ["id"], order_by, 1).drop("rank")


def _select_new_or_updated(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Materialize the new or strictly newer incoming associations, with a ``change`` column."""
    latest_df = materialize(
        get_latest_associations(incoming_df.select(*existing_df.columns)), "delivered"
    )
    existing_versions = (
        semi_join(existing_df, latest_df, "id")
        .groupBy("id")
        .agg(F.max(struct("maj_time")).alias("stored"))
    )
    is_new = col("stored").isNull()
    return materialize(
        latest_df.join(existing_versions, "id", "left")
        .filter(is_new | (struct("maj_time") > col("stored")))
        .select(
            *existing_df.columns,
            when(is_new, "inserted").otherwise("updated").alias("change"),
        ),
        "accepted",
    )


def upsert_associations(registry: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming associations that are new or strictly newer than the stored ones.

    Returns the IDs that were ``inserted`` or ``updated``.
    """
    upserts = _select_new_or_updated(registry.read(), incoming_df)
    registry.merge(upserts.drop("change"))
    return upserts.select("id", "change")


def _update_association_flags(lake: Lake, sirets: DataFrame, links: DataFrame) -> None:
    """Update the golden records, statistics and search flags to reflect new links."""
    deduplicated_links = gold.deduplicate_links_by_siret(links)
    for table_name in ("golden_record", "search_view"):
        existing_df = semi_join(lake[table_name].read(), sirets, "siret")
        relinked_df = skew_safe_join(
            existing_df.drop("rna"), deduplicated_links, "siret", "left"
        )
        flagged_df = relinked_df.withColumn(
            "is_association", association_flag(col("rna"))
        )
        lake[table_name].merge(flagged_df.select(*existing_df.columns))
    lake["stats_view"].replace(gold.postal_stats(lake["golden_record"].read()))


def apply_delivery(lake: Lake, delivery_dir: str) -> DataFrame:
    """Apply a directory of association shards to the bronze, silver and link tables and all views.

    Only new and changed associations are matched, using the rules that produced the stored links.
    Returns the links that were ``added`` and ``removed``. Downstream tables are written before
    their upstream tables, so retrying an interrupted run picks up the remaining work.
    """
    rules = lake.rules()
    registry = lake["rna_bronze"]
    links_table = lake["rna_sirene_mapping"]
    upserts = _select_new_or_updated(
        registry.read(), ingest_delivery(lake, delivery_dir)
    ).drop("change")
    changed_ids = upserts.select(col("id").alias("id_rna"))
    silver_df = normalize_associations(upserts)

    existing_links = links_table.read()
    matched_links = link_registries(lake["sirene_silver"].read(), silver_df, rules)
    link_diff = materialize(
        _diff_links(semi_join(existing_links, changed_ids, "id_rna"), matched_links),
        "difference",
    )
    unchanged_links = anti_join(
        semi_join(existing_links, link_diff, "siret"), link_diff, LINK_KEY
    )
    added_links = link_diff.filter(col("change") == "added").select(*LINK_KEY)
    links = materialize(unchanged_links.unionByName(added_links), "links")

    _update_association_flags(lake, link_diff, links)
    links_table.merge(links, cleared=link_diff.select("siret").distinct())
    lake["rna_silver"].merge(silver_df, cleared=changed_ids)
    registry.merge(upserts)
    return link_diff


def affected_establishments(lake: Lake, link_diff: DataFrame) -> DataFrame:
    """Report each relinked SIRET's ``gained`` and ``lost`` IDs and its current state in the lake."""

    def collect_rna_ids(change_type: str) -> Column:
        return sort_array(
            collect_list(when(col("change") == change_type, col("id_rna")))
        )

    def aggregate_by_siret(table_name: str, *aggregates: Column) -> DataFrame:
        return (
            semi_join(lake[table_name].read(), link_diff, "siret")
            .groupBy("siret")
            .agg(*aggregates)
        )

    golden_records = aggregate_by_siret(
        "golden_record",
        association_flag(F.min("rna")).alias("is_association"),
        F.min("code_postal").alias("code_postal"),
    )
    document_counts = aggregate_by_siret(
        "search_view", count_if("is_association").alias("flagged_documents")
    )
    area_stats = (
        lake["stats_view"]
        .read()
        .selectExpr("code_postal", "associations AS area_associations")
    )
    return (
        link_diff.groupBy("siret")
        .agg(
            collect_rna_ids("added").alias("gained"),
            collect_rna_ids("removed").alias("lost"),
        )
        .join(skew_safe_join(golden_records, area_stats, "code_postal"), "siret")
        .join(document_counts, "siret")
        .select(
            "siret",
            "gained",
            "lost",
            "is_association",
            "flagged_documents",
            "area_associations",
        )
    )
