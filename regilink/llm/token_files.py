"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Tasks scan
blocks independently, and a prefix scan over per-block summaries resolves documents that cross block
boundaries, regardless of how many blocks they span.
"""

import string
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

from regilink.llm.prefix_sums import with_running_max, with_running_total
from regilink.operators.joins import task_count
from regilink.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22

# The prefix scan groups each file's blocks into stripes of 2 ** _STRIPE_BITS blocks.
_STRIPE_BITS = 10


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``file`` URI and size in ``bytes`` for a directory or glob, without reading data."""
    listing = spark.read.format("binaryFile").load(pattern)
    return listing.select("_metadata.file_path", "length").toDF("file", "bytes")


def _find_separators(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block with the file-level token offset just past each separator."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            file, size, block = row.to_pylist()[0].values()
            if size % dtype.itemsize:
                raise ValueError(f"{file} does not hold a whole number of {dtype} ids.")
            start = block * block_tokens
            filesystem, path = FileSystem.from_uri(quote(file, safe=string.punctuation))
            with filesystem.open_input_file(path) as source:
                n_bytes = min(
                    block_tokens * dtype.itemsize, size - start * dtype.itemsize
                )
                ids = np.frombuffer(
                    source.read_at(n_bytes, start * dtype.itemsize), dtype
                )
            ends = np.flatnonzero(ids == separator) + start + 1
            yield row.append_column("ends", pa.array([ends]))

    last_block = expr(f"(bytes - 1) div {block_tokens * dtype.itemsize}")
    return (
        files.filter(col("file").isNotNull() & (col("bytes") > 0))
        .groupBy("file")
        .agg(F.max("bytes").cast("long").alias("bytes"))
        .withColumn("block", explode(sequence(lit(0), last_block)))
        .repartition(task_count(files.sparkSession), "file", "block")
        .mapInArrow(
            scan_blocks, "file string, bytes long, block long, ends array<long>"
        )
        .withColumn("is_last", col("block") == last_block)
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files listed by :func:`list_token_files`.

    The columns are ``file``, ``document`` (zero-based index within the file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators
    delimit an empty document. Tokens after a file's last separator form an unterminated document;
    documents never span files. Empty files and null file names are skipped, duplicate listings are
    counted once, and a file that ends partway through a token id fails the job.
    """
    token_dtype = np.dtype(dtype)
    blocks = materialize(
        _find_separators(files, separator, token_dtype, block_tokens), "separators"
    )
    summaries = blocks.select(
        "file",
        "block",
        array_size("ends").alias("count"),
        array_max("ends").alias("last_end"),
    )
    scan_args = ["file"], "block", _STRIPE_BITS
    summaries = with_running_total(summaries, "documents_before", "count", *scan_args)
    summaries = with_running_max(summaries, "end_before", "last_end", *scan_args)

    # Close an unterminated document with a virtual separator just past the end of the file.
    file_tokens = expr(f"bytes div {token_dtype.itemsize}")
    unterminated = col("is_last") & ~col("last_end").eqNullSafe(file_tokens)
    ends = when(unterminated, array_append("ends", file_tokens + 1)).otherwise(
        col("ends")
    )
    starts = array_prepend("ends", coalesce("end_before", lit(0)))
    spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    return (
        blocks.join(summaries, ["file", "block"])
        .select(
            "file",
            "bytes",
            "documents_before",
            posexplode(spans).alias("place", "span"),
        )
        .filter(col("span.end").isNotNull())
        .select(
            "file",
            (col("documents_before") + col("place")).alias("document"),
            "span.start",
            (col("span.end") - col("span.start") - 1).alias("n_tokens"),
            (col("span.end") <= file_tokens).alias("terminated"),
        )
    )


def summarize_token_counts(counts: DataFrame) -> DataFrame:
    """Aggregate ``documents``, ``tokens`` and ``longest`` per file and overall (null ``file``)."""
    return counts.rollup("file").agg(
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
