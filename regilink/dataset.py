"""Access to a folder of bronze tables and logs, and the tables that queries derive from it."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regilink.linkage.keys import (
    union_registries,
    match_keys,
    sides,
    materialize_match_keys,
)
from regilink.linkage.links import (
    LINK_KEY,
    first_links,
    find_scored_links,
    spanning_links,
)
from regilink.operators import gold, normalize
from regilink.operators.changes import get_latest_updates, drop_deleted_records
from regilink.operators.joins import anti_join
from regilink.operators.normalize import BAN, RNA, SIRENE
from regilink.plans.lake import Lake
from regilink.sources.buckets import without_bucket
from regilink.sources.files import parquet_scan
from regilink.sources.scratch import materialize, scratch_folder


class Dataset:
    """Read-only access to tables stored as ``<folder>/<name>.parquet``.

    Derived tables are computed lazily and cached per instance. Published tables are written to
    a per-instance lake in the scratch area.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return parquet_scan(self.spark, f"{self.folder}/{name}.parquet")

    @cached_property
    def lake(self) -> Lake:
        """The scratch lake that this instance publishes to."""
        return Lake(self.spark, scratch_folder(self.spark, "lake"))

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        """The three bronze registry tables, keyed by source name."""
        return {source: self[source] for source in (SIRENE, RNA, BAN)}

    @cached_property
    def establishments(self) -> DataFrame:
        """Silver establishments."""
        return normalize.normalize_establishments(self[SIRENE])

    @cached_property
    def associations(self) -> DataFrame:
        """Silver associations."""
        return normalize.normalize_associations(self[RNA])

    @cached_property
    def addresses(self) -> DataFrame:
        """Silver addresses."""
        return normalize.normalize_addresses(self[BAN])

    @cached_property
    def row_keys(self) -> DataFrame:
        """The match keys of all establishment and association rows, including duplicates."""
        return match_keys(union_registries(self.establishments, self.associations))

    @cached_property
    def keys(self) -> DataFrame:
        """The distinct match keys, materialized."""
        return materialize_match_keys(
            union_registries(self.establishments, self.associations)
        )

    @cached_property
    def links(self) -> DataFrame:
        """The link table, published to the lake."""
        return self.lake["rna_sirene_mapping"].replace(
            find_scored_links(self.keys).select(*LINK_KEY)
        )

    @cached_property
    def first_links(self) -> DataFrame:
        """One link per linked siret, materialized. Cheaper than ``links`` and sufficient for gold."""
        return materialize(first_links(*sides(self.keys)), "links")

    @cached_property
    def spanning_links(self) -> DataFrame:
        """A materialized link subset that preserves all linked records and connected components."""
        return materialize(spanning_links(self.keys), "links")

    @cached_property
    def records(self) -> DataFrame:
        """The golden record without coordinates."""
        return gold.attach_association(self.establishments, self.first_links)

    @cached_property
    def golden(self) -> DataFrame:
        """The published golden record, without the bucket column."""
        return without_bucket(self.golden_with_buckets)

    @cached_property
    def golden_with_buckets(self) -> DataFrame:
        """The published golden record, with the bucket column used for lookups."""
        golden_df = gold.golden_record(
            self.establishments, self.first_links, self.addresses
        )
        return self.lake["golden_record"].replace_with_buckets(golden_df)

    @cached_property
    def stats(self) -> DataFrame:
        """Statistics per postal code, published to the lake."""
        return self.lake["stats_view"].replace(gold.postal_stats(self.records))

    @cached_property
    def changes(self) -> DataFrame:
        """The latest update per siret in the change feed, materialized."""
        return materialize(get_latest_updates(self["sirene_updates"]), "changes")

    def updated(self) -> "Dataset":
        """Return a new dataset with the change feed applied to the establishments."""
        updated_dataset = Dataset(self.spark, self.folder)
        unchanged_df = anti_join(self.establishments, self.changes, "siret")
        updated_dataset.establishments = materialize(
            unchanged_df.unionByName(drop_deleted_records(self.changes)), "silver"
        )
        return updated_dataset
