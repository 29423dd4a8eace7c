"""Establishment versioning: snapshot deduplication, change data capture (CDC) and snapshot diffs.

Each change feed row either contains the full new state of a siret or deletes it. Updates are
applied in (``changed_at``, ``update_id``) order, regardless of out-of-order or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from regilink.functions.formats import SIRET, matches_pattern
from regilink.operators.joins import skew_safe_join
from regilink.operators.normalize import (
    ESTABLISHMENT_STATE,
    establishment_state,
    require_columns,
)
from regilink.operators.ordering import with_earlier_max
from regilink.operators.quality import true_condition_names
from regilink.sources.scratch import materialize

DELETE_OP = "D"


def get_latest_establishments(sirene: DataFrame) -> DataFrame:
    """Return each siret's last processed bronze row as a silver row, with its bronze row count."""
    state = struct(
        *(value.alias(name) for name, value in establishment_state().items())
    )
    return (
        require_columns(sirene, ["siret"])
        .groupBy(
            "siret", col("datederniertraitementetablissement").alias("processed_at")
        )
        .agg(F.min(state).alias("state"), count("*").alias("rows"))
        .groupBy("siret")
        .agg(
            F.max(struct("processed_at", "state")).alias("last"),
            F.sum("rows").alias("row_count"),
        )
        .select("siret", "last.state.*", "last.processed_at", "row_count")
    )


def _sortable_update_struct() -> Column:
    """Convert a change feed row to a struct that sorts in the order updates are applied."""
    is_delete = col("op") == DELETE_OP
    values = (
        when(~is_delete, value).alias(name)
        for name, value in establishment_state().items()
    )
    return struct(
        "changed_at",
        "update_id",
        struct(is_delete.alias("deleted"), *values).alias("state"),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per siret: its id, timestamp, ``deleted`` flag and silver state.

    Supports streaming DataFrames.
    """
    return (
        require_columns(updates, ["siret"])
        .groupBy("siret")
        .agg(F.max(_sortable_update_struct()).alias("update"))
        .select("siret", "update.update_id", "update.changed_at", "update.state.*")
    )


def drop_deleted_records(changes: DataFrame) -> DataFrame:
    """Filter deletes out of the latest updates and return the rest as silver rows."""
    return changes.filter(~col("deleted")).select("siret", *ESTABLISHMENT_STATE)


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep the update with the highest ``update_id`` for each siret and timestamp ``at``."""
    return (
        require_columns(updates, ["siret"])
        .groupBy("siret", col("changed_at").alias("at"))
        .agg(F.max(_sortable_update_struct()).alias("update"))
    )


def establishment_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 establishment history with [``valid_from``, ``valid_to``) intervals.

    No-op updates do not create a version, and a delete only closes the current one.
    """
    micros = unix_micros("at")
    changes = (
        with_earlier_max(
            _deduplicate_updates(updates), "previous", col("update"), "siret", micros
        )
        .filter(~col("update.state").eqNullSafe(col("previous.state")))
        .select("siret", "at", "update.state.*")
    )
    # Negate timestamps so that the maximum over preceding rows gives the next change.
    periods = with_earlier_max(
        materialize(changes, "changes"), "next", -micros, "siret", -micros
    )
    return periods.filter(~col("deleted")).select(
        "siret",
        col("at").alias("valid_from"),
        timestamp_micros(-col("next")).alias("valid_to"),
        *ESTABLISHMENT_STATE,
    )


def lookup_as_of(
    requests: DataFrame, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Look up the change feed state as of request time for each request with a well-formed siret.

    ``state`` is ``updated`` or ``deleted`` once the siret has an update, and ``snapshot`` or
    ``unknown`` before that. Requests and updates are unioned into one timeline per siret to avoid
    a range join.
    """
    valid_requests = (
        requests.filter(matches_pattern(col("siret"), SIRET))
        .select("request_id", "siret", col("requested_at").alias("at"))
        .distinct()
    )
    is_request = col("request_id").isNotNull()
    events = valid_requests.unionByName(
        _deduplicate_updates(updates), allowMissingColumns=True
    )
    resolved_requests = with_earlier_max(
        events, "in_force", col("update"), "siret", unix_micros("at"), [is_request]
    ).filter(is_request)
    snapshot_sirets = snapshot.select(
        "siret", lit(True).alias("in_snapshot")
    ).distinct()
    state = (
        when(col("in_force.state.deleted"), "deleted")
        .when(col("in_force").isNotNull(), "updated")
        .when(col("in_snapshot"), "snapshot")
        .otherwise("unknown")
    )
    return skew_safe_join(resolved_requests, snapshot_sirets, "siret", "left").select(
        "request_id",
        "siret",
        state.alias("state"),
        "in_force.update_id",
        *(f"in_force.state.{name}" for name in ("status", "enseigne", "code_postal")),
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the sirets ``added``, ``removed`` or ``changed`` between two silver snapshots.

    A column has changed if its set of distinct values for the siret differs, so duplicate rows have
    no effect. Only sirets with a row missing from one snapshot are compared column by column.
    """
    old_mask, new_mask, both_mask = 1, 2, 3
    sides_agg = bit_or("sides").alias("sides")
    rows = (
        old.withColumn("sides", lit(old_mask))
        .unionByName(new.withColumn("sides", lit(new_mask)))
        .groupBy("siret", *ESTABLISHMENT_STATE)
        .agg(sides_agg)
    )
    is_unmatched = col("sides") != both_mask
    candidate_sirets = rows.filter(is_unmatched).select("siret").distinct()
    change_flags = {
        name: bool_or(is_unmatched & (col("column") == name))
        for name in ESTABLISHMENT_STATE
    }
    compared = (
        skew_safe_join(rows, candidate_sirets, "siret", "left_semi")
        .unpivot(["siret", "sides"], list(ESTABLISHMENT_STATE), "column", "value")
        .groupBy("siret", "column", "value")
        .agg(sides_agg)
        .groupBy("siret")
        .agg(true_condition_names(change_flags).alias("columns"), sides_agg)
    )
    change_type = (
        when(~is_unmatched, "changed")
        .when(col("sides") == new_mask, "added")
        .otherwise("removed")
    )
    return compared.filter(size("columns") > 0).select(
        "siret",
        change_type.alias("change"),
        when(is_unmatched, array()).otherwise(col("columns")).alias("changed_columns"),
    )


def apply_count_deltas(
    counts: DataFrame, key: str, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Compute ``counts + added - removed`` per key, keeping rows whose counts reach zero."""
    measures = [name for name in counts.columns if name != key]
    negated = removed.select(key, *((-col(name)).alias(name) for name in measures))
    return (
        counts.unionByName(added)
        .unionByName(negated)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
