"""Parquet snapshots published at fixed paths, for consumers unaware of table versioning."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from regilink.sources.files import parquet_sink
from regilink.sources.filesystem import exists, list_names, resolve, write_text

# Readers skip directories whose names start with an underscore.
_STAGING_DIR = "_editions"


class Publisher:
    """Publishes snapshots of data products to ``<root>/<product>``.

    Each snapshot is written to a staging directory and renamed into place, so the path never
    exposes mixed or partial output. The path is briefly absent between the two renames, which must
    be atomic, as on HDFS or a local disk. A publisher deletes its own superseded snapshots and
    failed writes. Snapshots from earlier runs are only moved to staging, and :meth:`retired` lists
    them for a retention job.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._signature = f"_published_by_{uuid.uuid4().hex}"

    def path(self, product: str) -> str:
        """Return the published path of a product."""
        return f"{self._root}/{product}"

    def publish(self, product: str, df: DataFrame) -> None:
        """Publish ``df`` as the current snapshot of a product."""
        new, old = (
            f"{self._root}/{_STAGING_DIR}/{product}-{uuid.uuid4().hex}"
            for _ in range(2)
        )
        try:
            parquet_sink(df, new)
        except Exception:
            self._remove(new)
            raise
        write_text(self._spark, f"{new}/{self._signature}", "")
        if exists(self._spark, self.path(product)):
            self._rename(self.path(product), old)
        self._rename(new, self.path(product))
        if exists(self._spark, f"{old}/{self._signature}"):
            self._remove(old)

    def retired(self) -> list[str]:
        """List snapshots left by earlier runs. Call only when no publish is in progress."""
        staging_dir = f"{self._root}/{_STAGING_DIR}"
        return [
            f"{staging_dir}/{name}" for name in list_names(self._spark, staging_dir)
        ]

    def _rename(self, source: str, target: str) -> None:
        fs, source_path = resolve(self._spark, source)
        if not fs.rename(source_path, resolve(self._spark, target)[1]):
            raise OSError(f"Could not rename {source} to {target}")

    def _remove(self, snapshot_path: str) -> None:
        fs, hadoop_path = resolve(self._spark, snapshot_path)
        fs.delete(hadoop_path, True)
