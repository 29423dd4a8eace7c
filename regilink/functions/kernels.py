"""Vectorized kernels with no Spark built-in equivalent: Jaro-Winkler, signatures and MinHash.

The module is pickled by value and imports nothing from this package, so executors need only
NumPy and Arrow.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Winkler prefix boost: Jaro scores above 0.7 get a bonus per common leading byte, up to four.
PREFIX_BYTES = 4
PREFIX_WEIGHT = 0.1
BOOST_THRESHOLD = 0.7

# Bytes are counted in 32 classes (A-Z map to distinct classes), with each count capped at four.
_BYTE_CLASSES = 32
_BYTE_COUNT_DEPTH = 4

# A string signature has five fields: two bitmasks with one bit per counted byte, the number of
# bytes over the cap, the prefix packed into an integer, and the reciprocal of the length.
SIGNATURE_FIELDS = {
    "low": "long",
    "high": "long",
    "rest": "long",
    "head": "long",
    "per_byte": "double",
}

# Bitmask types holding one bit per byte of a string, and a batch size that fits the CPU cache.
_BITMASK_DTYPES = (np.uint16, np.uint32, np.uint64)
_PAIRS_PER_BATCH = 40_000


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each string's length. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def _to_byte_matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded byte matrix (one string per column), its validity mask and the lengths."""
    data, lengths = _to_utf8_buffer(texts)
    valid_mask = np.arange(lengths.max(initial=PREFIX_BYTES)) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape, np.uint8)
    matrix[valid_mask] = data
    return matrix.T.copy(), valid_mask.T.copy(), lengths


def _score_pairs(left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
    left, left_unmatched, left_lengths = _to_byte_matrix(left_texts)
    right, right_unmatched, right_lengths = _to_byte_matrix(right_texts)
    left_valid = left_unmatched.copy()
    right_valid = right_unmatched.copy()
    window = np.maximum(np.maximum(left_lengths, right_lengths) // 2 - 1, 0)
    max_window = int(window.max())
    in_window = np.abs(np.arange(-max_window, max_window + 1))[:, None] <= window

    # Left byte i matches the first equal, unmatched right byte j in its window. This depends only
    # on smaller i and j, so each anti-diagonal (constant i + j) is vectorized across all pairs.
    for diagonal in range(len(left) + len(right) - 1):
        start = max(0, diagonal - len(right) + 1, (diagonal - max_window + 1) // 2)
        end = min(len(left) - 1, diagonal, (diagonal + max_window) // 2) + 1
        if start < end:
            i = slice(start, end)
            j = slice(diagonal - end + 1, diagonal - start + 1)
            matched = (
                (left[i] == right[j][::-1])
                & left_unmatched[i]
                & right_unmatched[j][::-1]
            )
            matched &= in_window[
                2 * start - diagonal + max_window : 2 * end - diagonal + max_window : 2
            ]
            left_unmatched[i] ^= matched
            right_unmatched[j] ^= matched[::-1]

    left_matched = left_valid ^ left_unmatched
    right_matched = right_valid ^ right_unmatched
    matches = left_matched.sum(axis=0)
    cumulative_mismatches = np.append(
        0, np.cumsum(left.T[left_matched.T] != right.T[right_matched.T])
    )
    transpositions = np.diff(cumulative_mismatches[np.cumsum(matches)], prepend=0) // 2
    prefix = slice(PREFIX_BYTES)
    prefix_equal = (
        (left[prefix] == right[prefix]) & left_valid[prefix] & right_valid[prefix]
    )
    prefix_lengths = np.logical_and.accumulate(prefix_equal).sum(axis=0)
    return _jaro_winkler_from_counts(
        matches, transpositions, prefix_lengths, left_lengths, right_lengths
    )


def _jaro_winkler_from_counts(
    matches: np.ndarray,
    transpositions: np.ndarray,
    prefix_lengths: np.ndarray,
    left_lengths: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    # Keep this order of operations: many pairs score exactly on a threshold, so rounding matters.
    jaro = (
        matches / np.maximum(left_lengths, 1)
        + matches / np.maximum(right_lengths, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3
    return np.where(
        jaro > BOOST_THRESHOLD, jaro + prefix_lengths * PREFIX_WEIGHT * (1 - jaro), jaro
    )


def jaro_winkler_scores(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute Jaro-Winkler on the UTF-8 bytes of full strings; 0 if either is empty or null.

    Pairs are batched by similar length, so one long string does not slow down the others.
    """
    left_size, right_size = (
        np.frexp(_to_utf8_buffer(texts)[1] // 40)[1] for texts in (left, right)
    )
    size_buckets = left_size * 64 + right_size
    scores = np.zeros(len(left))
    for bucket in np.unique(size_buckets):
        rows = np.flatnonzero(size_buckets == bucket)
        scores[rows] = _score_pairs(left.take(rows), right.take(rows))
    return pa.array(scores)


def _bit_parallel_score_matrix(
    left_texts: pa.Array, right_texts: pa.Array, mask_dtype: type
) -> np.ndarray:
    """Score all left/right pairs, encoding right byte positions as ``mask_dtype`` bitmasks."""
    left, left_valid, left_lengths = _to_byte_matrix(left_texts)
    right, right_valid, right_lengths = _to_byte_matrix(right_texts)
    # Bitmask of each byte value's positions in each right string. The value 256 pads left strings.
    position_masks = np.zeros((257, len(right_texts)), mask_dtype)
    for j, is_valid in enumerate(right_valid):
        position_masks[right[j, is_valid], is_valid] |= mask_dtype(1 << j)
    left = np.where(left_valid, left.astype(np.intp), 256)

    left_lengths = left_lengths[:, None]
    window = np.maximum(np.maximum(left_lengths, right_lengths) // 2 - 1, 0).astype(
        np.uint8
    )
    in_window = ((np.uint64(2) << window.astype(np.uint64)) - np.uint64(1)).astype(
        mask_dtype
    )
    right_unmatched = ~np.zeros(window.shape, mask_dtype)
    left_matched = []
    for i, byte_values in enumerate(left):
        candidates = position_masks[byte_values] & in_window & right_unmatched
        right_unmatched ^= candidates & -candidates
        left_matched.append(candidates != 0)
        in_window += in_window + (i < window)

    # Compare the matched bytes of both strings in order, counting mismatches for transpositions.
    right_matched = ~right_unmatched
    prefix_equal = np.ones(window.shape, bool)
    matches, mismatches, prefix_lengths = np.zeros((3, *window.shape), np.uint8)
    for i, byte_values in enumerate(left):
        equal_mask = position_masks[byte_values]
        match_bit = (right_matched & -right_matched) * left_matched[i]
        right_matched ^= match_bit
        matches += left_matched[i]
        mismatches += (match_bit & equal_mask) != match_bit
        if i < PREFIX_BYTES:
            prefix_equal &= (equal_mask & mask_dtype(1 << i)) != 0
            prefix_lengths += prefix_equal
    return _jaro_winkler_from_counts(
        matches,
        mismatches // 2,
        prefix_lengths.astype(float),
        left_lengths,
        right_lengths,
    )


def jaro_winkler_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the matrix of :func:`jaro_winkler_scores` for all left/right string pairs."""
    left_lengths = _to_utf8_buffer(left)[1]
    right_lengths = _to_utf8_buffer(right)[1]
    bit_widths = [np.iinfo(mask_dtype).bits for mask_dtype in _BITMASK_DTYPES]
    rows_by_length = np.argsort(left_lengths)[
        : np.count_nonzero(left_lengths <= bit_widths[-1])
    ]
    right_buckets = np.searchsorted(bit_widths, right_lengths)
    scores = np.zeros((len(left), len(right)))
    for bucket, mask_dtype in enumerate(_BITMASK_DTYPES):
        columns = np.flatnonzero(right_buckets == bucket)
        if not len(columns):
            continue
        right_texts = right.take(columns)
        batch_size = _PAIRS_PER_BATCH // len(columns) + 1
        for start in range(0, len(rows_by_length), batch_size):
            rows = rows_by_length[start : start + batch_size]
            scores[np.ix_(rows, columns)] = _bit_parallel_score_matrix(
                left.take(rows), right_texts, mask_dtype
            )

    rows, columns = np.nonzero(
        (left_lengths > bit_widths[-1])[:, None] | (right_lengths > bit_widths[-1])
    )
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        i = rows[start : start + _PAIRS_PER_BATCH]
        j = columns[start : start + _PAIRS_PER_BATCH]
        scores[i, j] = jaro_winkler_scores(left.take(i), right.take(j)).to_numpy()
    return scores


def score_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of two (text, count) lists, yield the number of ``pairs`` per ``score``."""
    for batch in batches:
        for row in zip(*batch.columns):
            (left, left_counts), (right, right_counts) = (
                side.values.flatten() for side in row
            )
            scores = jaro_winkler_matrix(left, right).ravel()
            weights = np.outer(left_counts.to_numpy(), right_counts.to_numpy()).ravel()
            unique_scores, pair_counts = np.unique(scores, return_counts=True)
            is_repeated = weights != 1
            np.add.at(
                pair_counts,
                np.searchsorted(unique_scores, scores[is_repeated]),
                weights[is_repeated] - 1,
            )
            yield pa.record_batch({"score": unique_scores, "pairs": pair_counts})


def byte_signatures(texts: pa.Array) -> pa.Array:
    """Compute each string's signature as a struct of ``SIGNATURE_FIELDS``."""
    data, lengths = _to_utf8_buffer(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * _BYTE_CLASSES, lengths) + data % _BYTE_CLASSES
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * _BYTE_CLASSES)
    bits = counts.reshape(-1, 1, _BYTE_CLASSES) > np.arange(_BYTE_COUNT_DEPTH)[:, None]
    low, high = np.packbits(bits).view(np.int64).reshape(-1, 2).T

    padded = np.append(data, np.uint8(0))
    starts = np.cumsum(lengths) - lengths
    packed_prefix = np.zeros_like(lengths)
    for offset in range(PREFIX_BYTES):
        packed_prefix = (
            packed_prefix * 256
            + padded[np.where(offset < lengths, starts + offset, -1)]
        )

    fields = (
        low,
        high,
        lengths - bits.sum(axis=(1, 2)),
        packed_prefix,
        1 / np.maximum(lengths, 1),
    )
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields], list(SIGNATURE_FIELDS)
    )


def minhash_band_keys(hash_sets: pa.Array, bands: int, rows_per_band: int) -> pa.Array:
    """Compute one MinHash LSH key per band for each non-empty list of 64-bit hashes.

    Two sets with Jaccard similarity ``s`` share a given band's key with probability
    ``s ** rows_per_band``.
    """
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    offsets = hash_sets.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    multipliers = np.random.PCG64(0).random_raw((bands, rows_per_band)) | np.uint64(1)
    keys = np.zeros((bands, len(hash_sets)), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        keys[band] ^= np.minimum.reduceat(hashes * multiplier, starts)
    key_offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
    return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64))
