"""Build word shingle sets and run exact comparisons on the few hundred sets within a task."""

import numpy as np

from regilink.llm.batches import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    segment_ids,
)

_SHINGLES_PER_PRODUCT = 4_096


def build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    shingles, bounds = hash_ngrams(words.hashes(), words.counts, shingle_words)
    sets = map(np.sort, np.split(shingles, bounds[1:-1]))
    return [
        hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] for hashes in sets
    ]


def jaccard_matrix(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the left and right sets.

    If both arguments are the same list object, the diagonal is set to 0.
    """
    sizes = [np.array(list(map(len, side))) for side in (left, right)]
    postings = []
    for side, side_sizes in zip((left, right), sizes):
        shingles = np.concatenate(side)
        order = np.argsort(shingles)
        postings.append((shingles[order], segment_ids(side_sizes)[order], len(side)))
    (left_keys, _, _), (right_keys, _, _) = postings
    match_counts = np.searchsorted(right_keys, left_keys, "right") - np.searchsorted(
        right_keys, left_keys
    )
    common = left_keys[
        (match_counts > (left is right))
        & np.concatenate([[True], left_keys[1:] != left_keys[:-1]])
    ]

    def build_incidence(
        columns: np.ndarray, shingles: np.ndarray, set_ids: np.ndarray, num_sets: int
    ):
        span = slice(
            shingles.searchsorted(columns[0]),
            shingles.searchsorted(columns[-1], "right"),
        )
        col_idx = columns.searchsorted(shingles[span])
        is_match = columns[col_idx] == shingles[span]
        matrix = np.zeros((num_sets, len(columns)), np.float32)
        matrix[set_ids[span][is_match], col_idx[is_match]] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        columns = common[start : start + _SHINGLES_PER_PRODUCT]
        overlap += (
            build_incidence(columns, *postings[0])
            @ build_incidence(columns, *postings[1]).T
        )
    if left is right:
        np.fill_diagonal(overlap, 0)
    return overlap / (np.add.outer(*sizes) - overlap)


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def find_core_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_near_core(shingles: np.ndarray, core: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to the core to match every other near-core set.

    The intersection of two sets is at least the core minus the shingles each is missing, and their
    union is at most the core plus the extra shingles in each. Two sets that each meet the threshold
    with their own missing and extra shingles counted twice therefore meet it with each other.
    """
    overlap = len(np.intersect1d(shingles, core, assume_unique=True))
    return (2 * overlap - len(core)) / (
        len(core) + 2 * (len(shingles) - overlap)
    ) >= threshold
