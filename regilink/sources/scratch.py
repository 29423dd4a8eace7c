"""Scratch tables in the shared directory configured by ``spark.checkpoint.dir``.

Intermediate results used by several steps are materialized there once. Unlike cached data, they
survive executor loss and give Spark accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from regilink.sources.files import parquet_sink
from regilink.sources.filesystem import resolve

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def _shared_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regilink-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the scratch scope or application exits."""
    path = f"{_shared_checkpoint_dir(spark)}/regilink-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_paths = _scoped_folders.get()
    if scoped_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, truncating its lineage."""
    return parquet_sink(df, f"{scratch_folder(df.sparkSession, label)}/rows")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so they do not accumulate in long jobs."""
    scoped_paths: list[str] = []
    reset_token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for path in scoped_paths:
            fs, hadoop_path = resolve(spark, path)
            fs.delete(hadoop_path, True)
