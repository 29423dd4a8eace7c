"""Assign documents to folds and draw bounded samples of labelled training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from regilink.sources.scratch import materialize

_HASH_BUCKETS = 1 << 40


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id``, cast to string, maps to ``fold``; false for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def hash_sample(
    df: DataFrame, key_cols: list[str], max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key_cols``, independently of partitioning.

    A pre-filter leaves only about ``max_rows`` rows to sort and limit, regardless of task count.
    """
    if total_rows <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(lit("sample"), *key_cols), lit(_HASH_BUCKETS))
    candidates = df.filter(
        hash_bucket < _HASH_BUCKETS * (1.1 * max_rows + 100) / total_rows
    )
    return candidates.orderBy(hash_bucket, *key_cols).limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Materialize ``text`` and ``label`` (0 or 1) for at most ``max_rows`` labelled documents.

    Null ids and labels are ignored. Multiple labels for an id are resolved by majority vote, with
    ties going to 1. Multiple texts for an id are deduplicated by taking the lexicographic minimum.
    """
    majority_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((avg(col(label_col).cast("int")) >= 0.5).cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    majority_labels = materialize(majority_labels, "votes")
    sampled_labels = broadcast(
        hash_sample(majority_labels, ["doc_id"], max_rows, majority_labels.count())
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(texts.select("text", "label"), "labelled")
