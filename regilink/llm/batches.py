"""Shared helpers for vectorized text processing: batch slicing, tokenization and hashing."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text bytes processed at a time, capped because intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``max_bytes`` of ``text``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        target_bytes = end_offsets[-1] // (end_offsets[-1] // max_bytes + 1) + 1
        split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch[start:stop]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield each slice from :func:`iter_row_slices` with its texts as bytes; nulls become empty."""
    for rows in iter_row_slices(batches, max_bytes):
        yield rows, rows["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array], schema: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` in an Arrow UDF that returns one value per row.

    The UDF is marked non-deterministic only so that a plan that uses it twice evaluates it once.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(slice_texts) for _, slice_texts in slices])

    return arrow_udf(process_batch, schema).asNondeterministic()(text)


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:], dtype=np.int64)
    return bounds


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the sizes of consecutive segments."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds; an empty segment sums to 0."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[bounds])


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the byte offsets in ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        # Pad the buffer so that hashing can read eight bytes from any offset in the last word.
        self._folded = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._folded, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_boundaries[::2].copy()
        self._origins = offsets([len(text) + 1 for text in texts]) + 1
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            self._folded.translate(None, b" "), offsets(self.lengths)
        )

    def byte_range(
        self, text_idx: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte range of words ``start_word:end_word``, relative to their text."""
        word_offset = self.bounds[text_idx]
        byte_offset = self._origins[text_idx]
        last_word = word_offset + end_word - 1
        start = self._starts[word_offset + start_word]
        stop = self._starts[last_word] + self.lengths[last_word]
        return start - byte_offset, stop - byte_offset

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        chunks = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            position_salt = remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO
            return splitmix64_mix((chunks[starts] << unused_bits) + position_salt)

        result = hash_chunks(self._starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * (segment_positions(n_extra_chunks) + 1)
        extra_hashes = hash_chunks(
            self._starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        result[long_words] += segment_sums(extra_hashes, offsets(n_extra_chunks))
        return result


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and the offsets that delimit each text's hashes.

    A text with fewer than ``n`` words, including an empty one, is zero-padded to a single n-gram.
    """
    padding = np.maximum(n - word_counts, 0)
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
    rolling_hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    cross_text_idx = np.cumsum(word_counts + padding)[:-1, None] - np.arange(1, n)
    return splitmix64_mix(np.delete(rolling_hashes, cross_text_idx.ravel())), offsets(
        word_counts + padding - n + 1
    )
