"""Candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

In each tree, a set is a leaf whose path is a sequence of MinHash labels. Sorting the leaves by
path flattens the trie, so a node is a contiguous run of leaves with a common prefix. Two sets with
Jaccard similarity ``s`` share a node at depth ``d`` with probability ``s ** d``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    col,
    count_if,
    explode,
    lit,
    substring,
)

from regilink.llm.batches import splitmix64_mix
from regilink.operators.joins import skew_safe_join, task_count
from regilink.sources.scratch import materialize

_LABEL_DTYPE = np.dtype(">u2")
_SHINGLES_PER_BATCH = 1_024


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity settings and tree dimensions for the LSH forest.

    ``recall`` is the minimum probability of finding a set exactly at the similarity ``threshold``;
    it is much higher for more similar sets. Paths have ``depth`` labels, and prefixes have at least
    ``min_depth``. A node with more than ``crowd`` leaves is oversized, and is searched only when
    needed to meet the recall target.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 24
    depth: int = 8
    min_depth: int = 4
    crowd: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.min_depth <= self.depth:
            raise ValueError("The threshold or the depths are out of range.")
        if self.trees * self.log_miss(self.min_depth) > log(1 - self.recall):
            raise ValueError("This recall needs more trees or a smaller min_depth.")

    def log_miss(self, depth: int) -> float:
        """Return the log-probability that one tree misses a pair at the threshold, at ``depth``."""
        return log(max(1 - self.threshold**depth, 1e-300))

    def signatures(self, sets: list[np.ndarray]) -> list[bytes]:
        """Compute a MinHash signature for each non-empty set of 64-bit hashes.

        A signature concatenates one path per tree, each prefixed with its tree index.
        """
        seeds = np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit integers.
        permutations = splitmix64_mix(seeds).astype(np.uint32)[:, None] | 1
        paths = np.empty((len(sets), self.trees, 1 + self.depth), _LABEL_DTYPE)
        paths[..., 0] = np.arange(self.trees)
        for signature, hashes in zip(paths, sets):
            hashes = hashes.astype(np.uint32)
            starts = range(0, len(hashes), _SHINGLES_PER_BATCH)
            blocks = (hashes[start : start + _SHINGLES_PER_BATCH] for start in starts)
            block_minima = [(permutations * block).min(axis=1) for block in blocks]
            signature[:, 1:] = np.minimum.reduce(block_minima).reshape(
                self.trees, self.depth
            )
        return [signature.tobytes() for signature in paths]


def _nodes(sets: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Find nodes with multiple leaves, descending from ``min_depth`` while they are oversized.

    Leaves are range-partitioned regardless of node boundaries, so a very large node is spread over
    many tasks. The first and last runs of a batch may continue in another batch, so they are always
    emitted as partial nodes.
    """

    def find_prefix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in filter(len, batches):
            paths = leaves["path"].cast(
                pa.binary((1 + config.depth) * _LABEL_DTYPE.itemsize)
            )
            paths = np.frombuffer(
                paths.buffers()[1], _LABEL_DTYPE, len(leaves) * (1 + config.depth)
            )
            prefixes = np.ones(len(leaves), np.uint64)
            is_active = np.ones(len(leaves), bool)
            for depth, labels in enumerate(paths.reshape(len(leaves), -1).T):
                prefixes = splitmix64_mix(prefixes + labels)
                if depth < config.min_depth:
                    continue
                starts = np.flatnonzero(
                    np.insert(prefixes[1:] != prefixes[:-1], 0, True)
                )
                run_offsets = np.append(starts, len(leaves))
                sizes = np.diff(run_offsets)
                is_partial = (starts == 0) | (run_offsets[1:] == len(leaves))
                selected_runs = np.flatnonzero(
                    is_active[starts] & ((sizes > 1) | is_partial)
                )
                is_active &= np.repeat((sizes > config.crowd) | is_partial, sizes)
                yield pa.record_batch(
                    {
                        "node": prefixes[starts[selected_runs]].view(np.int64),
                        "depth": np.full(len(selected_runs), depth, np.int32),
                        "leaves": pa.ListArray.from_arrays(
                            run_offsets, leaves["set_id"]
                        ).take(selected_runs),
                    }
                )

    path_bytes = (1 + config.depth) * _LABEL_DTYPE.itemsize
    paths = [
        substring("signature", 1 + tree * path_bytes, path_bytes)
        for tree in range(config.trees)
    ]
    partial_nodes = (
        sets.select("set_id", explode(array(*paths)).alias("path"))
        .repartitionByRange(task_count(sets.sparkSession), "path", "set_id")
        .sortWithinPartitions("path")
        .mapInArrow(find_prefix_runs, "node long, depth int, leaves array<long>")
    )
    partial_nodes = materialize(partial_nodes, "nodes")
    node_stats = partial_nodes.groupBy("node").agg(
        F.sum(array_size("leaves")).alias("size"),
        F.min(array_min("leaves")).alias("first"),
    )
    return skew_safe_join(partial_nodes, node_stats.filter(col("size") > 1), "node")


def _stopping_depth(config: LSHForestConfig, set_window: Window) -> Column:
    """Return the shallowest depth at which a set must search its oversized nodes.

    The search always ascends a tree while the parent node is not oversized. It then ascends all
    remaining trees together, one level at a time, until the recall target is met.
    """
    depth = lit(config.min_depth)
    log_miss = lit(config.trees * config.log_miss(config.min_depth))
    for level in range(config.min_depth, config.depth):
        num_oversized = count_if((col("depth") == level) & (col("size") > config.crowd))
        log_miss += num_oversized.over(set_window) * (
            config.log_miss(level + 1) - config.log_miss(level)
        )
        depth += (log_miss <= log(1 - config.recall)).cast("int")
    return depth


def find_shared_nodes(sets: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Find the nodes that each set (``set_id``, ``signature``) shares with other sets.

    The output has ``set_id``, ``node``, ``reaches`` and ``leader``. Where ``reaches`` is true, the
    set must be compared with every leaf of the node. ``leader`` is the smallest id in any of the
    set's nodes, and is usually the same for similar sets.
    """
    set_window = Window.partitionBy("set_id")
    is_oversized = col("size") > config.crowd
    should_search = ~is_oversized | (
        col("depth") >= _stopping_depth(config, set_window)
    )
    leader = F.min("first").over(set_window)
    return (
        _nodes(sets, config)
        .select(explode("leaves").alias("set_id"), "node", "depth", "size", "first")
        .select(
            "set_id", "node", should_search.alias("reaches"), leader.alias("leader")
        )
    )
