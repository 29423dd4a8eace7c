"""Versioned tables with atomic overwrite, append and upsert.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to a new numbered subdirectory, which becomes visible only once it has a commit marker::

    golden_record/00000001-full-<tag>-<nonce>/     full snapshot
    golden_record/00000002-merge-<tag>-<nonce>/    delta with the rows of changed keys
    answers/00000018-since10-<tag>-<nonce>/        compacted appends from version 10 onward

An interrupted write therefore leaves the table unchanged. Concurrent writers are not supported.
This module never deletes data; :meth:`Table.superseded` lists what a retention job may remove.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from regilink.operators.joins import without_broadcast_if_large
from regilink.sources.buckets import without_bucket
from regilink.sources.files import COMMIT_MARKER, parquet_scan, parquet_sink
from regilink.sources.filesystem import exists, list_names

# Deltas since the last full snapshot are merged on read; after this many the table is compacted.
MAX_PENDING_MERGES = 8

# Tiered compaction fan-in: this many appends are compacted together, then this many compacted
# versions, and so on. Both the live directory count and write amplification stay logarithmic.
APPENDS_PER_COMPACTION = 8

_FULL = "full"
_APPEND = "append"
_MERGE = "merge"
_BUNDLE = "since"
_VERSION_NAME = re.compile(
    rf"(\d+)-({_FULL}|{_APPEND}|{_MERGE}|{_BUNDLE}\d+)-(\w*)-\w+"
)


class MissingTableError(FileNotFoundError):
    """Raised when reading a table that has no committed version."""


class Version(NamedTuple):
    """A single table write. ``tag`` is a writer-supplied identifier of its input."""

    number: int
    kind: str
    tag: str
    path: str

    @property
    def covers_from(self) -> int:
        """The number of the oldest version whose data this version covers."""
        if self.kind.startswith(_BUNDLE):
            return int(self.kind.removeprefix(_BUNDLE))
        return 0 if self.kind == _FULL else self.number


@dataclass(frozen=True)
class Table:
    """A versioned table directory. ``key`` is the merge key, which need not be unique."""

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    sink: Callable[[DataFrame, str], DataFrame] = parquet_sink

    def _begun(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, list_names(self.spark, self.path))
        )
        return sorted(
            Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches
        )

    def live(self, without: str | None = None) -> list[Version]:
        """Return the committed versions that make up the current table state, oldest first.

        If ``without`` is given, ignore trailing writes with that tag. Superseded directories are
        never opened, however many there are.
        """
        live: list[Version] = []
        for version in reversed(self._begun()):
            is_needed = (
                version.number < live[-1].covers_from
                if live
                else version.tag != without
            )
            if is_needed and exists(self.spark, f"{version.path}/{COMMIT_MARKER}"):
                live.append(version)
        return live[::-1]

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.live(), default=None)

    def is_at(self, tag: str) -> bool:
        """Return whether the latest committed version has this tag."""
        latest = self.latest()
        return latest is not None and latest.tag == tag

    def superseded(self) -> list[str]:
        """List paths of superseded versions and failed writes, except any possibly in progress."""
        live = self.live()
        latest_number = live[-1].number if live else 0
        return [
            v.path for v in self._begun() if v.number <= latest_number and v not in live
        ]

    def read(self, without: str | None = None) -> DataFrame:
        """Read the current table state, ignoring any trailing writes tagged ``without``."""
        return without_bucket(self.read_with_buckets(without))

    def read_with_buckets(self, without: str | None = None) -> DataFrame:
        """Like :meth:`read`, but keep the bucket column, if any, for partition pruning."""
        live = self.live(without)
        if not live:
            raise MissingTableError(f"No finished table at {self.path}")
        return self._rows(live)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        return without_bucket(self.replace_with_buckets(df, tag))

    def replace_with_buckets(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Like :meth:`replace`, but keep the bucket column, if any, in the result."""
        return self._write(df, _FULL, tag)

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to a table with no merge key. Repeating the latest tag is a no-op."""
        if self.key:
            raise ValueError(
                f"{self.path} has a key: merge into it instead of appending"
            )
        if tag and self.is_at(tag):
            return
        while versions := _select_versions_to_compact(self.live()):
            self._write(
                self._rows(versions),
                f"{_BUNDLE}{versions[0].covers_from}",
                versions[-1].tag,
            )
        self._write(df, _APPEND, tag)

    def merge(
        self, df: DataFrame, cleared: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys and writing only the delta.

        Existing rows for keys in ``cleared`` are deleted even if ``df`` has no replacement. Key
        comparison is null-safe. Repeating the latest tag is a no-op; an empty tag inherits it.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge by")
        live = self.live()
        if not live:
            self.replace(df, tag)
            return
        if tag and live[-1].tag == tag:
            return
        delta = df.withColumn("_cleared", lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.key, lit(True).alias("_cleared"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        if len(live) > MAX_PENDING_MERGES:
            self.compact()
        self._write(delta, _MERGE, tag or live[-1].tag)

    def compact(self) -> None:
        """Rewrite the table as one full snapshot that supersedes all earlier versions."""
        self.replace(self.read(), self.latest().tag)

    def _write(self, df: DataFrame, kind: str, tag: str) -> DataFrame:
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"A tag may hold only letters, digits and underscores: {tag!r}"
            )
        latest = self.latest()
        version_number = latest.number + 1 if latest else 1
        sink = parquet_sink if kind == _MERGE else self.sink
        return sink(
            df, f"{self.path}/{version_number:08d}-{kind}-{tag}-{uuid.uuid4().hex[:8]}"
        )

    def _rows(self, versions: list[Version]) -> DataFrame:
        base = parquet_scan(self.spark, *(v.path for v in versions if v.kind != _MERGE))
        delta_paths = [version.path for version in versions if version.kind == _MERGE]
        if not delta_paths:
            return base
        # Combine the deltas first, so that the base table is joined only once.
        tombstone_field = StructField("_cleared", BooleanType())
        schema = StructType([*without_bucket(base).schema, tombstone_field])
        deltas = [parquet_scan(self.spark, path, schema=schema) for path in delta_paths]
        all_deltas = parquet_scan(self.spark, *delta_paths, schema=schema)
        delta_row_count = all_deltas.count()

        def exclude_keys(df: DataFrame, delta: DataFrame) -> DataFrame:
            return self._without_keys(
                df, without_broadcast_if_large(delta, delta_row_count)
            )

        net_delta = reduce(
            lambda acc, delta: exclude_keys(acc, delta).unionByName(delta), deltas
        )
        unchanged = exclude_keys(base, all_deltas)
        upserts = net_delta.filter(~col("_cleared")).drop("_cleared")
        return unchanged.unionByName(upserts, allowMissingColumns=True)

    def _without_keys(self, df: DataFrame, delta: DataFrame) -> DataFrame:
        changed_keys = delta.select(
            *(col(name).alias(f"_changed_{name}") for name in self.key)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_changed_{name}")) for name in self.key
        ]
        return df.join(changed_keys, join_condition, "left_anti")


def _select_versions_to_compact(live: list[Version]) -> list[Version]:
    """Return the last ``APPENDS_PER_COMPACTION`` versions if they fill one tier, otherwise none."""
    candidates = [
        version for version in live[-APPENDS_PER_COMPACTION:] if version.kind != _FULL
    ]
    tiers = {
        int(log(v.number - v.covers_from + 1, APPENDS_PER_COMPACTION))
        for v in candidates
    }
    return (
        candidates
        if len(candidates) == APPENDS_PER_COMPACTION and len(tiers) == 1
        else []
    )
