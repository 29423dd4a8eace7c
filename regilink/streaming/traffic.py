"""Streaming jobs that answer lookup requests and track service usage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from regilink.functions.labels import association_flag
from regilink.operators.joins import semi_join
from regilink.operators.lookup import OK, find_records
from regilink.operators.normalize import require_columns
from regilink.search.suggestions import explode_query_tokens
from regilink.sources.scratch import materialize
from regilink.sources.tables import Table
from regilink.streaming.batches import foreach_batch, merge_into, deduplicate_stream

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
SESSION_GAP_MICROS = 30 * MINUTE_MICROS
FOLLOW_UP_MICROS = 10 * MINUTE_MICROS

# Limits the undercount of any term to 0.05% of the total number of query tokens.
TERM_COUNTERS = 2_000

TRAFFIC_KEY = ("endpoint", "hour_start")
SESSION_KEY = ("visitor_id", "session_start")


def _time_bucket(timestamp: Column | str, micros: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_us = unix_micros(timestamp)
    return call_function("div", epoch_us - pmod(epoch_us, lit(micros)), lit(micros))


def answer_lookups(
    requests: DataFrame, golden: DataFrame, responses: Table
) -> DataStreamWriter:
    """Append one response from the golden records for each deduplicated SIRET request."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        is_association = when(col("outcome") == OK, association_flag(col("rna")))
        results = find_records(golden, batch).select(
            "request_id",
            "requested_at",
            "outcome",
            "name",
            "status",
            "code_postal",
            is_association.alias("is_association"),
            "is_ban_validated",
        )
        responses.append(results, tag)

    return foreach_batch(deduplicate_stream(requests, "request_id"), process_batch)


def count_traffic(
    logs: Mapping[str, DataFrame], hourly_counts: Table
) -> DataStreamWriter:
    """Upsert exact distinct request and visitor counts per endpoint and UTC hour (``TRAFFIC_KEY``).

    Each request is exploded into a request ID row and a visitor ID row. Deduplicating and counting
    these rows gives both distinct counts without collecting an hour's IDs in a single task.
    """
    ids = create_map(lit("request"), "request_id", lit("visitor"), "visitor_id")
    hour_start = timestamp_micros(
        _time_bucket("requested_at", HOUR_MICROS) * HOUR_MICROS
    )
    id_dfs = (
        log.select(
            lit(endpoint).alias("endpoint"),
            hour_start.alias("hour_start"),
            explode(ids).alias("kind", "id"),
        )
        for endpoint, log in logs.items()
    )
    counts = (
        require_columns(reduce(DataFrame.unionByName, id_dfs), ["id"])
        .dropDuplicates()
        .groupBy(*TRAFFIC_KEY)
        .agg(
            count_if(col("kind") == "request").alias("requests"),
            count_if(col("kind") == "visitor").alias("visitors"),
        )
    )
    return merge_into(counts, hourly_counts)


def _sessionize_updated_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Assign ``session`` numbers by inactivity gap and keep only sessions with a new span."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("session_start", "is_new")
    preceding = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_time = unix_micros("session_start") - F.max(unix_micros("session_end")).over(
        preceding
    )
    session_window = Window.partitionBy("visitor_id", "session")
    return (
        spans.withColumn("opens", idle_time > gap_micros)
        .withColumn("session", count_if("opens").over(visitor_window))
        .withColumn("touched", bool_or("is_new").over(session_window))
        .filter("touched")
    )


def _aggregate_sessions(
    spans: DataFrame, slot_sirets: DataFrame, gap_micros: int
) -> DataFrame:
    """Aggregate spans into one row per session, counting the distinct SIRETs in its time slots."""
    slots = sequence(
        _time_bucket("session_start", gap_micros),
        _time_bucket("session_end", gap_micros),
    )

    # Collect the earliest slot as a literal so that predicate pushdown can skip older files.
    min_slot = spans.agg(F.min(_time_bucket("session_start", gap_micros))).first()[0]
    return (
        spans.groupBy("visitor_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
        )
        .withColumn("slot", explode(slots))
        .join(slot_sirets.filter(col("slot") >= min_slot), ["visitor_id", "slot"])
        .groupBy(*SESSION_KEY, "session_end", "requests")
        .agg(count_distinct("siret").alias("sirets"))
    )


def track_sessions(
    requests: DataFrame,
    sessions: Table,
    slot_sirets: Table,
    gap_micros: int = SESSION_GAP_MICROS,
) -> DataStreamWriter:
    """Sessionize lookups per visitor, keyed by ``SESSION_KEY``. Late data may merge two sessions.

    Time slots are as wide as the session gap, so a visitor never has two sessions in one slot.
    Requests are pre-aggregated per slot, leaving at most one new row per slot to sort, even for a
    crawler. ``slot_sirets`` stores the SIRETs per visitor and slot, and is used to recompute the
    distinct counts of updated sessions.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch = batch.withColumn("slot", _time_bucket("requested_at", gap_micros))
        slot_sirets.append(batch.select("visitor_id", "slot", "siret").distinct(), tag)
        spans = batch.groupBy("visitor_id", "slot").agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("session_end"),
            count("*").alias("requests"),
            lit(True).alias("is_new"),
        )
        if sessions.latest():
            existing_sessions = semi_join(sessions.read(), batch, "visitor_id")
            existing_sessions = existing_sessions.withColumn("is_new", lit(False))
            spans = spans.unionByName(existing_sessions, allowMissingColumns=True)
        spans = materialize(_sessionize_updated_spans(spans, gap_micros), "spans")
        replaced = spans.filter(~col("is_new"))
        sessions.merge(
            _aggregate_sessions(spans, slot_sirets.read(), gap_micros), replaced, tag
        )

    return foreach_batch(
        deduplicate_stream(require_columns(requests, ["visitor_id"]), "request_id"),
        process_batch,
    )


def search_followups(
    searches: DataFrame, lookups: DataFrame, max_delay_micros: int = FOLLOW_UP_MICROS
) -> DataFrame:
    """Join each search to the same visitor's subsequent lookups within ``max_delay_micros``.

    Supports batch and streaming inputs. The join key is visitor and time slot, which limits skew
    from crawlers and compares a search only with lookups in its own slot and the next.
    """

    def prepare_events(log: DataFrame, kind: str, num_slots: int) -> DataFrame:
        slot = _time_bucket("requested_at", max_delay_micros)
        return deduplicate_stream(
            require_columns(log, ["visitor_id"]), "request_id"
        ).select(
            "visitor_id",
            col("request_id").alias(f"{kind}_id"),
            unix_micros("requested_at").alias(f"{kind}_at"),
            explode(sequence(slot, slot + num_slots - 1)).alias("slot"),
        )

    delay = col("lookup_at") - col("search_at")
    return (
        prepare_events(searches, "search", num_slots=2)
        .join(prepare_events(lookups, "lookup", num_slots=1), ["visitor_id", "slot"])
        .filter(delay.between(1, max_delay_micros))
        .select("search_id", "lookup_id", "visitor_id", delay.alias("delay_micros"))
    )


def record_followups(
    searches: DataFrame, lookups: DataFrame, followups: Table
) -> DataStreamWriter:
    """Append the pairs from :func:`search_followups` as rows arrive on either stream."""
    return foreach_batch(search_followups(searches, lookups), followups.append)


def track_frequent_terms(
    requests: DataFrame, summary: Table, num_counters: int = TERM_COUNTERS
) -> DataStreamWriter:
    """Maintain a Misra-Gries summary of query tokens: at most ``num_counters`` rows plus a total.

    Each micro-batch's counts are added to the summary, then every token count is decremented by
    the largest count outside the top ``num_counters``. Estimates undercount by at most
    ``total / (num_counters + 1)``. The total is stored in the row with a null ``token``.
    """

    def process_batch(batch: DataFrame, tag: str) -> None:
        if summary.is_at(tag):
            return
        token_and_total = explode(array("token", lit(None))).alias("token")
        counts = batch.select(token_and_total, lit(1).cast("long").alias("estimate"))
        if summary.latest():
            counts = counts.unionByName(summary.read())
        counts = counts.groupBy("token").agg(F.sum("estimate").alias("estimate"))
        counts = materialize(counts, "counts")
        is_token = col("token").isNotNull()
        cutoff_row = (
            counts.filter(is_token)
            .orderBy(desc("estimate"))
            .offset(num_counters)
            .first()
        )
        decrement = cutoff_row.estimate if cutoff_row else 0
        adjusted = col("estimate") - when(is_token, decrement).otherwise(0)
        summary.replace(
            counts.withColumn("estimate", adjusted).filter(col("estimate") > 0), tag
        )

    return foreach_batch(explode_query_tokens(requests), process_batch)


def frequent_terms(
    summary: DataFrame, min_share: float = 0.005, num_counters: int = TERM_COUNTERS
) -> DataFrame:
    """Return every token with at least ``min_share`` of the total. May include false positives."""
    total = summary.filter(col("token").isNull()).agg(F.sum("estimate")).scalar()
    threshold = (min_share - 1 / (num_counters + 1)) * total
    return summary.filter(col("token").isNotNull() & (col("estimate") >= threshold))
