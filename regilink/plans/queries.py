"""Queries that publish a table from the snapshot and then update it from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from regilink.dataset import Dataset
from regilink.linkage.keys import build_incremental_keys, sides
from regilink.linkage.links import first_links
from regilink.operators import gold
from regilink.operators.changes import drop_deleted_records
from regilink.operators.summaries import union_by_name
from regilink.plans import incremental
from regilink.plans.refresh import publish_search_index
from regilink.search.index import unflagged_documents
from regilink.sources.files import parquet_scan
from regilink.sources.scratch import materialize
from regilink.threads import run_concurrently


def upsert_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the silver establishments table and return the result."""
    dataset = Dataset(spark, folder)
    dataset.lake["sirene_silver"].replace(dataset.establishments)
    incremental.upsert_establishments(dataset.lake, dataset.changes)
    return dataset.lake["sirene_silver"].read()


def relink_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored links of changed establishments and return the added and removed links."""
    dataset = Dataset(spark, folder)
    _, association_keys = sides(dataset.keys)
    _, new_links = run_concurrently(
        spark,
        [
            lambda: dataset.links,
            lambda: incremental.match_changes(dataset.changes, association_keys),
        ],
    )
    return incremental.relink(dataset.lake, dataset.changes, new_links)


def upsert_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert changed establishments into the golden record table and return the result."""
    dataset = Dataset(spark, folder)
    lake = dataset.lake
    _, association_keys = sides(dataset.keys)

    def match_changes() -> DataFrame:
        keys = build_incremental_keys(
            drop_deleted_records(dataset.changes), association_keys
        )
        return materialize(first_links(*sides(keys)), "links")

    publish_jobs = [
        lambda: dataset.golden,
        lambda: lake["ban_silver"].replace(dataset.addresses),
    ]
    *_, new_links = run_concurrently(spark, [*publish_jobs, match_changes])
    incremental.upsert_golden_record(lake, dataset.changes, new_links)
    return lake["golden_record"].read()


def update_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change feed to the index and return the tokens whose document frequency changed."""
    dataset = Dataset(spark, folder)
    publish_search_index(dataset.lake, dataset.establishments)
    documents = unflagged_documents(drop_deleted_records(dataset.changes))
    return incremental.update_search_index(dataset.lake, dataset.changes, documents)


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish three tables at fixed paths before and after the change feed, and report on each."""
    dataset = Dataset(spark, folder)
    publisher = dataset.lake.publisher()
    association_counts = {
        "rna_sirene_mapping": count_distinct("id_rna"),
        "golden_record": count("rna"),
        "stats_view": zeroifnull(F.sum("associations")),
    }

    def publish(version: int, table_name: str, df: DataFrame) -> DataFrame:
        publisher.publish(table_name, df)
        published_df = parquet_scan(spark, publisher.path(table_name))
        report = published_df.agg(
            lit(version).alias("edition"),
            lit(table_name).alias("product"),
            lit(published_df.columns).alias("column_names"),
            count("*").alias("row_count"),
            count_distinct(published_df.columns[0]).alias("distinct_keys"),
            association_counts[table_name].alias("associations"),
        )
        return materialize(report, "edition")

    reports = []
    for version, state in enumerate([dataset, dataset.updated()], start=1):
        tables = {
            "rna_sirene_mapping": state.links,
            "golden_record": gold.golden_record(
                state.establishments, state.links, state.addresses
            ),
            "stats_view": gold.postal_stats(
                gold.attach_association(state.establishments, state.links)
            ),
        }
        jobs = [partial(publish, version, name, df) for name, df in tables.items()]
        reports += run_concurrently(spark, jobs)
    return union_by_name(reports)
