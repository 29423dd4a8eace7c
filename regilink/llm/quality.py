"""Language-agnostic quality classifier using boosted trees on document-level text statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from regilink.llm.batches import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    apply_text_udf,
    segment_ids,
    segment_sums,
)
from regilink.llm.boosting import BoostingParams, FlatTrees, fit_trees
from regilink.llm.folds import sample_labelled_texts

MAX_TRAINING_ROWS = 40_000
QUALITY_THRESHOLD = 0.3

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+=@^_|~\\",
    b"<>{}[]/",
)


def _byte_statistics(texts: list[bytes]) -> Iterator[np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = counts.sum(axis=1)
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    yield sizes
    yield -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(axis=1)
    for byte_class in _BYTE_CLASSES:
        yield frequencies[:, list(byte_class)].sum(axis=1)


def _repetition_ratios(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield per-text fractions of duplicate n-grams and of repeats of the most frequent n-gram."""
    sizes = np.diff(bounds)
    text_bits = len(sizes).bit_length()
    keys = np.sort(
        segment_ids(sizes).astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    run_starts = np.flatnonzero(np.insert(keys[1:] != keys[:-1], 0, True))
    run_bounds = np.searchsorted(run_starts, bounds)
    yield 1 - np.diff(run_bounds) / sizes
    yield (
        np.maximum.reduceat(np.diff(run_starts, append=len(keys)), run_bounds[:-1]) - 1
    ) / sizes


def _word_statistics(texts: list[bytes]) -> Iterator[np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    lengths, hashes = words.lengths, words.hashes()
    yield words.counts
    for values in (lengths, lengths**2, lengths <= 3, lengths >= 12):
        yield segment_sums(values, words.bounds) / np.maximum(words.counts, 1)
    for n in (1, 3):
        yield from _repetition_ratios(*hash_ngrams(hashes, words.counts, n))


def _line_statistics(text: bytes) -> tuple[float, float, float]:
    lines = text.splitlines() or [b""]
    num_punctuated = sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines)
    return (
        len(text) / len(lines),
        1 - len(set(lines)) / len(lines),
        num_punctuated / len(lines),
    )


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return per-text features: size, byte distribution, word lengths, repetition, line stats."""
    line_stats = np.array([_line_statistics(text) for text in texts])
    return np.column_stack(
        [*_byte_statistics(texts), *_word_statistics(texts), line_stats]
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Train a model for ``labels.quality`` on up to ``max_rows`` hash-sampled labelled documents.

    Features are computed on the executors, and only the sampled feature rows are collected.
    If there are no usable labels, the model scores every text as 0.5.
    """

    def extract_features(texts: list[bytes]) -> pa.Array:
        return pa.array(list(compute_text_statistics(texts)))

    features = apply_text_udf(extract_features, "array<double>", "text")
    labelled = sample_labelled_texts(documents, labels, "quality", max_rows)
    rows = labelled.select(
        array_append(features, col("label").cast("double"))
    ).toArrow()
    num_columns = compute_text_statistics([b""]).shape[1] + 1
    train_data = (
        rows.column(0).combine_chunks().flatten().to_numpy().reshape(-1, num_columns)
    )
    train_data = train_data[np.lexsort(train_data.T)]
    return fit_trees(train_data[:, :-1], train_data[:, -1], params)


def score_quality(
    documents: DataFrame, model: FlatTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    All rows are preserved, with no shuffle. Null text is scored as empty, and identical texts get
    the same score. Existing columns with either output name are overwritten.
    """

    def predict_scores(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    scored = documents.withColumn(
        "score", apply_text_udf(predict_scores, "double", "text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
