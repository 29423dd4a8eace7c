"""Build a master record for each cluster and track cluster lineage over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    sort_array,
    when,
)

from regilink.functions.formats import ACTIVE_STATUS
from regilink.functions.labels import association_flag, entity_type_label
from regilink.linkage.keys import ID_AND_NAME_COLUMNS, RECORD_KEY
from regilink.operators.joins import skew_safe_join
from regilink.operators.normalize import RNA, SIRENE
from regilink.operators.ordering import top_per_group
from regilink.operators.summaries import union_by_name
from regilink.sources.scratch import materialize


def _most_frequent_per_cluster(
    df: DataFrame, columns: Sequence[str], preferring: Sequence[str] = ()
) -> DataFrame:
    """Return the mode of ``columns`` per cluster, among rows where the first is non-empty."""
    counts = (
        df.filter(col(columns[0]) != "")
        .groupBy("cluster_id", *preferring, *columns)
        .count()
    )
    sort_order = [*preferring, desc("count"), *map(asc_nulls_last, columns)]
    return top_per_group(counts, ["cluster_id"], sort_order, 1).select(
        "cluster_id", *columns
    )


def build_master_records(
    clusters: DataFrame, establishments: DataFrame, associations: DataFrame
) -> DataFrame:
    """Build one record per cluster from the most frequent name and location in its silver rows.

    Association titles take precedence over trade names, ties are broken lexicographically, and
    duplicate rows are counted once.
    """

    def standardize_records(silver_df: DataFrame, source: str) -> DataFrame:
        column_mapping = dict(zip(ID_AND_NAME_COLUMNS[source], ("record_id", "name")))
        return (
            silver_df.distinct()
            .withColumnsRenamed(column_mapping)
            .withColumn("source", lit(source))
        )

    records = union_by_name(
        [
            standardize_records(establishments, SIRENE),
            standardize_records(associations, RNA),
        ]
    )
    records = skew_safe_join(
        records, clusters.select(*RECORD_KEY, "cluster_id"), RECORD_KEY
    )
    records = materialize(
        records.withColumn("is_site", col("source") == SIRENE), "members"
    )
    cluster_summary = (
        records.groupBy("cluster_id", "is_site", "record_id")
        .agg(bool_or(col("status") == ACTIVE_STATUS).alias("is_active"))
        .groupBy("cluster_id")
        .agg(
            count_if("is_site").alias("establishments"),
            count_if("is_active").alias("active"),
            sort_array(collect_list(expr("if(is_site, NULL, record_id)"))).alias(
                "rna_ids"
            ),
        )
    )
    return (
        cluster_summary.join(
            _most_frequent_per_cluster(records, ["name"], preferring=["is_site"]),
            "cluster_id",
            "left",
        )
        .join(
            _most_frequent_per_cluster(records, ["code_postal", "commune"]),
            "cluster_id",
            "left",
        )
        .withColumn("kind", entity_type_label(association_flag(get("rna_ids", 0))))
        .select(
            "cluster_id",
            "kind",
            "name",
            "code_postal",
            "commune",
            *cluster_summary.columns[1:],
        )
    )


def compute_cluster_lineage(
    old_clusters: DataFrame, new_clusters: DataFrame
) -> DataFrame:
    """Count the ``records`` in each old-to-new cluster transition and classify its ``event``."""

    def select_assignments(clusters: DataFrame, id_column: str) -> DataFrame:
        return clusters.select(*RECORD_KEY, col("cluster_id").alias(id_column))

    def maps_to_multiple_clusters(id_column: str) -> Column:
        return col(f"{id_column}_partners") > 1

    assignments = select_assignments(old_clusters, "old_id").join(
        select_assignments(new_clusters, "new_id"), RECORD_KEY, "full"
    )
    transitions = assignments.groupBy("old_id", "new_id").agg(
        count("*").alias("records")
    )
    transitions = materialize(transitions, "flows")
    lineage = transitions
    for id_column in ("old_id", "new_id"):
        transition_counts = (
            transitions.dropna()
            .groupBy(id_column)
            .agg(count("*").alias(f"{id_column}_partners"))
        )
        lineage = skew_safe_join(
            lineage,
            transition_counts.filter(maps_to_multiple_clusters(id_column)),
            id_column,
            "left",
        )
    event = (
        when(col("old_id").isNull(), "added")
        .when(col("new_id").isNull(), "removed")
        .when(
            maps_to_multiple_clusters("old_id") & maps_to_multiple_clusters("new_id"),
            "regrouped",
        )
        .when(maps_to_multiple_clusters("old_id"), "split")
        .when(maps_to_multiple_clusters("new_id"), "merged")
        .otherwise("continued")
    )
    return lineage.select("old_id", "new_id", event.alias("event"), "records")
