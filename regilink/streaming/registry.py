"""Streaming jobs for registry updates: association shards and the establishment CDC feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    explode,
    length,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from regilink.functions.text import tokens
from regilink.linkage.keys import (
    DEFAULT_RULES,
    MatchRules,
    build_incremental_keys,
    select_named_records,
    sides,
    materialize_match_keys,
)
from regilink.linkage.links import first_links, find_scored_links
from regilink.operators.changes import (
    DELETE_OP,
    apply_count_deltas,
    get_latest_updates,
    drop_deleted_records,
)
from regilink.operators.gold import attach_association, postal_stats
from regilink.operators.joins import skew_safe_join, tiled_join
from regilink.operators.normalize import (
    RNA,
    normalize_associations,
    normalize_establishments,
)
from regilink.search.forms import is_plain
from regilink.search.index import all_tokens, tokenised, unflagged_documents
from regilink.sources.records import in_read_order
from regilink.sources.scratch import materialize
from regilink.sources.shards import SHARD_COLUMNS, read_delivery, shard_line_stream
from regilink.sources.tables import Table
from regilink.streaming.batches import foreach_batch, merge_into, deduplicate_stream


def ingest_shards(
    spark: SparkSession, input_dir: str, silver: Table, quarantine: Table
) -> DataStreamWriter:
    """Append the valid records of each new shard in ``input_dir`` to a silver table exactly once.

    The table is initialized up front, so it is readable before the first shard arrives.
    """

    def append_to_silver(valid_df: DataFrame, tag: str = "") -> None:
        silver.append(normalize_associations(valid_df, keep=["file_path"]), tag)

    def process_batch(lines: DataFrame, tag: str) -> None:
        delivery = read_delivery(lines)
        quarantine.append(delivery.rejects, tag)
        append_to_silver(delivery.records, tag)

    if silver.latest() is None:
        columns = (lit("").alias(name) for name in ["file_path", *SHARD_COLUMNS])
        append_to_silver(spark.range(0).select(*columns))
    return foreach_batch(
        shard_line_stream(spark, input_dir), process_batch, prepare=in_read_order
    )


def track_establishments(updates: DataFrame, target: Table) -> DataStreamWriter:
    """Upsert the latest update per SIRET, including deletes, into a table keyed by ``siret``."""
    return merge_into(get_latest_updates(updates), target)


def _new_versions(updates: DataFrame) -> DataFrame:
    """Return deduplicated non-delete updates as silver rows with their ``update_id``."""
    versions = deduplicate_stream(updates.filter(col("op") != DELETE_OP), "update_id")
    return normalize_establishments(versions, keep=["update_id"])


def link_updates(
    updates: DataFrame,
    associations: DataFrame,
    links: Table,
    rules: MatchRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append (update_id, id_rna, siret, method) for every association that an update matches."""
    association_keys = materialize_match_keys(
        select_named_records(associations, RNA), rules
    )

    def process_batch(versions: DataFrame, tag: str) -> None:
        # Use update_id as the record key so that each update is matched independently.
        records = versions.withColumn("siret", col("update_id").cast("string"))
        matches = (
            find_scored_links(
                build_incremental_keys(records, association_keys, rules), rules
            )
            .select(col("siret").cast("long").alias("update_id"), "id_rna", "method")
            .join(versions, "update_id")
        )
        links.append(matches.select("update_id", "id_rna", "siret", "method"), tag)

    return foreach_batch(_new_versions(updates), process_batch)


def maintain_postal_stats(
    updates: DataFrame,
    associations: DataFrame,
    records: Table,
    stats: Table,
    rules: MatchRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Incrementally update postal statistics from establishment inserts, updates and deletes.

    ``records``, keyed by ``siret``, must be initialized with the output of ``attach_association``
    and ``stats`` with its statistics. Each micro-batch subtracts the previous counts of the changed
    SIRETs and adds their new counts.
    """
    association_keys = materialize_match_keys(
        select_named_records(associations, RNA), rules
    )

    def process_batch(changes: DataFrame, tag: str) -> None:
        upserts = drop_deleted_records(changes)
        links = first_links(
            *sides(build_incremental_keys(upserts, association_keys, rules)), rules
        )
        new_df = materialize(attach_association(upserts, links), "records")
        old_df = records.read(without=tag).join(changes, "siret", "left_semi")
        counts = apply_count_deltas(
            stats.read(without=tag),
            "code_postal",
            postal_stats(new_df),
            postal_stats(old_df),
        )
        stats.replace(counts.filter(col("total_entites") > 0), tag)
        records.merge(new_df, cleared=changes, tag=tag)

    return foreach_batch(get_latest_updates(updates), process_batch, "update")


def standing_searches(requests: DataFrame) -> DataFrame:
    """Return each distinct plain query ``q`` with its ``words`` and ``anchor`` token.

    The anchor is the query's token that appears in the fewest queries.
    """
    query_tokens = (
        requests.select("q")
        .distinct()
        .filter(is_plain(col("q")))
        .select("q", explode(array_distinct(tokens(col("q")))).alias("token"))
    )
    return (
        skew_safe_join(
            query_tokens, query_tokens.groupBy("token").count(), "token", "left"
        )
        .groupBy("q")
        .agg(
            collect_list("token").alias("words"),
            F.min(struct("count", -length("token"), "token"))["token"].alias("anchor"),
        )
    )


def raise_search_alerts(
    updates: DataFrame, requests: DataFrame, alerts: Table
) -> DataStreamWriter:
    """Append (update_id, q, siret) for every past plain search that an update matches."""
    searches = materialize(standing_searches(requests), "standing-searches")

    def process_batch(versions: DataFrame, tag: str) -> None:
        candidates = tokenised(unflagged_documents(versions, "update_id")).select(
            "update_id",
            "siret",
            all_tokens().alias("held"),
            explode(array_distinct(all_tokens())).alias("anchor"),
        )
        has_all_words = size(array_except("words", "held")) == 0
        matches = tiled_join(candidates, searches, ["anchor"], has_all_words)
        alerts.append(matches.select("update_id", "q", "siret"), tag)

    return foreach_batch(_new_versions(updates), process_batch)
