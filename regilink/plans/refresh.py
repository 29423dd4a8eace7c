"""Full refresh pipeline: ingest, normalize, match and views, connected through stored tables.

Each derived table is tagged with a hash of its rules and input versions. A resumed refresh reuses a
table only if that tag still matches, so partially written tables and stale tables from an earlier
refresh are rebuilt. Any failure stops the run.
"""

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from regilink.linkage.keys import MatchRules
from regilink.linkage.links import link_registries, log_link_count
from regilink.operators import gold, normalize
from regilink.operators.normalize import BAN, RNA, SIRENE
from regilink.plans.lake import SEARCH_TABLES, Lake
from regilink.search import index
from regilink.sources.csv import csv_scan, sample_source
from regilink.sources.filesystem import literal_pattern
from regilink.sources.scratch import scratch_scope
from regilink.sources.shards import SHARD_PATTERN, SHARD_SEPARATOR
from regilink.threads import run_concurrently

log = logging.getLogger(__name__)

STAGES = ("normalize", "match", "views")

# The number of rows per source in development mode.
SAMPLE_ROWS = 1_000


class Source(NamedTuple):
    """A registry's CSV source: name, glob pattern relative to the raw folder, and separator."""

    name: str
    pattern: str
    separator: str


# File patterns and separators as published by the registries.
SOURCES = (
    Source(SIRENE, "sirene/StockEtablissement_utf8*.csv", ","),
    Source(RNA, f"rna/{SHARD_PATTERN}", SHARD_SEPARATOR),
    Source(BAN, "ban/adresses-*.csv", ";"),
)

BUILT = "built"
REUSED = "reused"
MISSING = "missing"


class ProductResult(NamedTuple):
    """The refresh status of a table: built, reused, or missing its source files."""

    product: str
    status: str


def digest(*parts: object) -> str:
    """Return a short hash of ``parts`` for use as a version tag."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def ingest_sources(
    lake: Lake,
    raw_folder: str,
    sources: Iterable[Source] = SOURCES,
    max_rows: int | None = None,
) -> list[ProductResult]:
    """Load each source into its bronze table as strings. Report and skip sources with no files."""

    def load_source(source: Source) -> ProductResult:
        table_name = f"{source.name}_bronze"
        with scratch_scope(lake.spark):
            try:
                pattern = f"{literal_pattern(raw_folder)}/{source.pattern}"
                raw_df = csv_scan(lake.spark, pattern, source.separator)
            except FileNotFoundError as error:
                log.warning("Skipping %s: %s", source.name, error)
                return ProductResult(table_name, MISSING)
            lake[table_name].replace(sample_source(raw_df, max_rows))
        return ProductResult(table_name, BUILT)

    return run_concurrently(
        lake.spark, [partial(load_source, source) for source in sources]
    )


@dataclass(frozen=True)
class RefreshPipeline:
    """Runs the stages that follow ingestion. With ``resume``, up-to-date tables are reused.

    If ``rules`` is omitted, matching uses the rules from the previous run.
    """

    lake: Lake
    rules: MatchRules | None = None
    resume: bool = False

    def run(self, stages: Sequence[str] = STAGES) -> list[ProductResult]:
        """Run the given stages in order."""
        steps = {"normalize": self.normalize, "match": self.match, "views": self.views}
        return [result for stage in stages for result in steps[stage]()]

    def normalize(self) -> list[ProductResult]:
        """Normalize the bronze tables into silver tables."""
        return self._together(
            ("sirene_silver", self._restart_from_snapshot, "sirene_bronze"),
            ("rna_silver", normalize.normalize_associations, "rna_bronze"),
            ("ban_silver", normalize.normalize_addresses, "ban_bronze"),
        )

    def match(self) -> list[ProductResult]:
        """Build the link table from the silver tables."""
        rules = self.rules or self.lake.rules()
        inputs = ("sirene_silver", "rna_silver")
        self.lake.note_rules(self._tag(inputs, rules=rules), rules)
        result = self._make("rna_sirene_mapping", link_registries, *inputs, rules=rules)
        log_link_count(self.lake["rna_sirene_mapping"].read())
        return [result]

    def views(self) -> list[ProductResult]:
        """Build the golden record from silver and links, then derive the statistics and index."""
        inputs = "sirene_silver", "rna_sirene_mapping", "ban_silver"
        return [
            self._make("golden_record", gold.golden_record, *inputs),
            *self._together(
                ("stats_view", gold.postal_stats, "golden_record"),
                ("search_view", indexed_documents, "golden_record"),
            ),
            *self._together(
                ("search_postings", index.postings, "search_view"),
                ("search_vocabulary", index.vocabulary, "search_view"),
            ),
        ]

    def _restart_from_snapshot(self, sirene: DataFrame) -> DataFrame:
        """Rebuild silver from bronze. This discards merged updates, so clear their log too."""
        applied_updates = self.lake["applied_updates"]
        if applied_updates.latest():
            applied_updates.replace(applied_updates.read().filter(lit(False)))
        return normalize.normalize_establishments(sirene)

    def _together(self, *specs: tuple) -> list[ProductResult]:
        return run_concurrently(
            self.lake.spark, [partial(self._make, *spec) for spec in specs]
        )

    def _tag(self, inputs: Sequence[str], **options: object) -> str:
        # Identify versions by directory name so that the tag is independent of the root path.
        versions = (self.lake[name].latest() for name in inputs)
        return digest(
            options, [latest and latest.path.rpartition("/")[2] for latest in versions]
        )

    def _make(
        self,
        table_name: str,
        build: Callable[..., DataFrame],
        *inputs: str,
        **options: object,
    ) -> ProductResult:
        tag = self._tag(inputs, **options)
        if self.resume and self.lake[table_name].is_at(tag):
            return ProductResult(table_name, REUSED)
        log.info("Building %s", table_name)
        with scratch_scope(self.lake.spark):
            df = build(*(self.lake[name].read() for name in inputs), **options)
            self.lake[table_name].replace(df, tag)
        return ProductResult(table_name, BUILT)


def indexed_documents(records: DataFrame) -> DataFrame:
    """Convert gold records to the tokenized search documents stored in the index."""
    return index.tokenised(index.search_documents(records))


def search_index_writes(
    lake: Lake,
    establishments: DataFrame,
    records: Callable[[], DataFrame] | None = None,
) -> list[Callable[[], DataFrame]]:
    """Return independent jobs that write the documents, postings and vocabulary of establishments.

    If given, ``records`` builds the gold records that supply each document's city and association
    flag. Postings and vocabulary need neither, so they can be written while linkage is running.
    """
    tokenized_df = index.tokenised(index.unflagged_documents(establishments))
    view, postings, vocabulary = (lake[name] for name in SEARCH_TABLES)

    def write_documents() -> DataFrame:
        documents = indexed_documents(records()) if records else tokenized_df
        return view.replace_with_buckets(documents, digest(view.latest()))

    return [
        write_documents,
        lambda: postings.replace_with_buckets(index.postings(tokenized_df)),
        lambda: vocabulary.replace_with_buckets(index.vocabulary(tokenized_df)),
    ]


def publish_search_index(
    lake: Lake,
    establishments: DataFrame,
    records: Callable[[], DataFrame] | None = None,
) -> index.SearchIndex:
    """Index silver establishments and replace the lake's stored search index."""
    write_jobs = search_index_writes(lake, establishments, records)
    return index.SearchIndex(*run_concurrently(lake.spark, write_jobs))


def refresh_registry(
    lake: Lake,
    raw_folder: str,
    rules: MatchRules | None = None,
    max_rows: int | None = None,
) -> list[ProductResult]:
    """Run a full refresh from the raw CSV files."""
    return (
        ingest_sources(lake, raw_folder, max_rows=max_rows)
        + RefreshPipeline(lake, rules).run()
    )


def refresh_report(lake: Lake, results: Iterable[ProductResult]) -> DataFrame:
    """Report each table's status, row count and, where applicable, association count."""
    association_counts = {
        "golden_record": count("rna"),
        "stats_view": zeroifnull(F.sum("associations")),
        "search_view": count_if("is_association"),
    }

    def summarize(result: ProductResult) -> DataFrame:
        df = (
            lake.spark.range(0)
            if result.status == MISSING
            else lake[result.product].read()
        )
        return df.agg(
            lit(result.product).alias("product"),
            lit(result.status).alias("status"),
            count("*").alias("row_count"),
            association_counts.get(result.product, lit(None).cast("long")).alias(
                "associations"
            ),
        )

    summaries = run_concurrently(
        lake.spark, [partial(summarize, result) for result in results]
    )
    return reduce(DataFrame.unionByName, summaries)
