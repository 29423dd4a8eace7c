"""Data lake catalog: the path and merge key of each table under a single root directory."""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from regilink.linkage.keys import DEFAULT_RULES, MatchRules
from regilink.search.index import SearchIndex
from regilink.sources.buckets import BY_INITIAL, BY_SIRET, BY_TEXT, BY_TOKEN
from regilink.sources.editions import Publisher
from regilink.sources.files import json_sink, parquet_sink
from regilink.sources.filesystem import list_names, read_text, write_text
from regilink.sources.tables import Table

# Each table's layer and merge key.
TABLES = {
    "sirene_bronze": ("bronze", ()),
    "rna_bronze": ("bronze", ("id",)),
    "ban_bronze": ("bronze", ()),
    "rna_delivery": ("bronze", ()),
    "rejected_rows": ("quarantine", ()),
    "rejected_shards": ("quarantine", ()),
    "sirene_silver": ("silver", ("siret",)),
    "rna_silver": ("silver", ("id_rna",)),
    "ban_silver": ("silver", ()),
    "rna_sirene_mapping": ("silver", ("siret",)),
    "applied_updates": ("silver", ("siret",)),
    "establishment_history": ("silver", ()),
    "golden_record": ("gold", ("siret",)),
    "stats_view": ("gold", ()),
    "organisations": ("gold", ()),
    "departement_summaries": ("gold", ()),
    "search_view": ("search", ("siret",)),
    "search_postings": ("search", ("siret",)),
    "search_vocabulary": ("search", ()),
    "link_classifier_quality": ("models", ()),
    "match_weights": ("models", ()),
}

SEARCH_TABLES = ("search_view", "search_postings", "search_vocabulary")

# Serving tables are bucketed so that key lookups read only a few files.
LAYOUTS = {
    "golden_record": BY_SIRET,
    "search_view": BY_TEXT,
    "search_postings": BY_TOKEN,
    "search_vocabulary": BY_INITIAL,
}

# Tables that are also published as plain Parquet directories.
PUBLIC_TABLES = ("rna_sirene_mapping", "golden_record", "stats_view")


@dataclass(frozen=True)
class Lake:
    """Access to the tables under ``root``, on any file system shared by all executors."""

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> Table:
        layer, merge_key = TABLES[name]
        sink = LAYOUTS[name].write if name in LAYOUTS else parquet_sink
        return Table(self.spark, f"{self.root}/{layer}/{name}", merge_key, sink)

    def _rules_path(self, links_tag: str) -> str:
        return f"{self['rna_sirene_mapping'].path}/_rules-{links_tag}.json"

    def note_rules(self, links_tag: str, rules: MatchRules) -> None:
        """Save the match rules for the link table version about to be written with this tag."""
        path = self._rules_path(links_tag)
        rules_json = json.dumps(asdict(rules))
        if read_text(self.spark, path) != rules_json:
            write_text(self.spark, path, rules_json)

    def rules(self) -> MatchRules:
        """Return the match rules used for the stored links, or the defaults if none were saved."""
        links_version = self["rna_sirene_mapping"].latest()
        rules_json = links_version and read_text(
            self.spark, self._rules_path(links_version.tag)
        )
        if not rules_json:
            return DEFAULT_RULES
        stored_rules = json.loads(rules_json)
        return MatchRules(
            **stored_rules | {"stopwords": tuple(stored_rules["stopwords"])}
        )

    def publisher(self) -> Publisher:
        """Return a publisher that writes tables to ``<root>/public/<name>`` as plain Parquet."""
        return Publisher(self.spark, f"{self.root}/public")

    def expired(self) -> list[str]:
        """List the obsolete table directories that a retention job can delete."""
        export_root = f"{self.root}/export"
        export_names = list_names(self.spark, export_root)
        tables = [Table(self.spark, f"{export_root}/{name}") for name in export_names]
        tables += [self[name] for name in TABLES]
        superseded = [path for table in tables for path in table.superseded()]
        return superseded + self.publisher().retired()

    def search_index(self) -> SearchIndex:
        """Load the stored search index."""
        return SearchIndex(*(self[name].read_with_buckets() for name in SEARCH_TABLES))

    def export(self, name: str, documents: DataFrame) -> DataFrame:
        """Write documents as JSON Lines, replacing the previous export, and read them back."""
        return Table(self.spark, f"{self.root}/export/{name}", sink=json_sink).replace(
            documents
        )

    def new_model_path(self, name: str) -> str:
        """Return a unique output path for a new model."""
        return f"{self.root}/models/{name}/{uuid.uuid4().hex}"
