"""Self-join a corpus on the Jaccard similarity of word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size forms a single shingle, so null and blank texts are duplicates of each other. Documents with
identical shingle sets are deduplicated first. An LSH forest generates candidate pairs, and every
link is then verified against the full sets.

Candidate pairs are never shuffled. Sets that are grouped in the forest are bucketed into cells of
bounded size, and one task compares two cells with a matrix product; each pair of sets is compared
in at most one such tile. In a group with many cells, the sets close enough to the group's core
shingles provably form a clique, so comparisons between them are skipped.

Rows are identified by ``doc_id`` and ``text``. Duplicate rows are treated like any other duplicate
document, and null ids sort last. Other columns are ignored.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_sort,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from regilink.llm.batches import iter_text_slices
from regilink.llm.lsh_forest import LSHForestConfig, find_shared_nodes
from regilink.llm.shingles import (
    find_core_shingles,
    find_component_roots,
    is_near_core,
    build_shingle_sets,
    jaccard_matrix,
)
from regilink.operators.components import connected_components
from regilink.operators.joins import skew_safe_join, task_count, tiled_join
from regilink.sources.scratch import materialize

# Approximate maximum number of sets per cell. Cells with unusually long texts hold fewer.
CELL_SETS = 512
_TYPICAL_TEXT_BYTES = 2_048

# Row limit for broadcasting a lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000

_TILES_PER_BATCH = 256
_NO_CLIQUE = -1


def _row_key() -> Column:
    identity = concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    return unhex(md5(identity)).alias("row_key")


def _join_broadcast_if_small(
    df: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small to avoid shuffling texts."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), "row_key", how)
    return skew_safe_join(df, lookup_df, "row_key", how)


def _compute_shingles(
    sets: pa.StructArray, config: LSHForestConfig
) -> list[np.ndarray]:
    texts = sets.field("text").cast(pa.binary()).fill_null(b"").to_pylist()
    return build_shingle_sets(texts, config.shingle_words)


def _build_clique_links(cells: DataFrame) -> DataFrame:
    """Return each clique member (``a``), the clique's minimum id (``b``) and in-clique ``links``."""
    members = cells.filter(col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("set_id").alias("b"), F.sum("copies").alias("n")
    )
    return skew_safe_join(members, cliques, "clique").selectExpr(
        "set_id", "b", "n - copies"
    )


class JaccardJoin:
    """Jaccard similarity self-join. The constructor eagerly reads and sketches the documents."""

    def __init__(
        self,
        documents: DataFrame,
        config: LSHForestConfig = LSHForestConfig(),
        sets_per_cell: int = CELL_SETS,
    ) -> None:
        self._documents = documents
        self._forest = config
        self._cell_sets = sets_per_cell

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(batches):
                sets = build_shingle_sets(texts, config.shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "row_key": batch["row_key"],
                        "set_key": [
                            hashlib.blake2b(s, digest_size=16).digest() for s in sets
                        ],
                        "bytes": list(map(len, texts)),
                        "signature": config.signatures(sets),
                    }
                )

        schema = (
            "doc_id long, row_key binary, set_key binary, bytes long, signature binary"
        )
        texts = documents.select(col("doc_id").cast("long"), _row_key(), "text")
        self._rows = materialize(texts.mapInArrow(compute_sketches, schema), "sketches")
        sort_key = struct(
            col("doc_id").isNull().alias("anonymous"), "doc_id", "row_key"
        )
        sets = self._rows.groupBy("set_key").agg(
            F.min(sort_key).alias("first"),
            count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
            first("signature").alias("signature"),
        )
        self._sets = materialize(
            sets.withColumn("set_id", monotonically_increasing_id()), "sets"
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        return materialize(find_shared_nodes(self._sets, self._forest), "nodes")

    @cached_property
    def _cells(self) -> DataFrame:
        members = (
            self._nodes.select("set_id", "leader").distinct().join(self._sets, "set_id")
        )
        return self._dealt(
            members.select("*", "first.row_key", lit(_NO_CLIQUE).alias("clique"))
        )

    def _dealt(self, members: DataFrame) -> DataFrame:
        """Hash each set to a ``cell``, one of ``strips`` buckets per (leader, clique) group."""
        keys = ["leader", "clique"]
        members = members.select("set_id", "copies", "bytes", "row_key", *keys)
        load = greatest(col("bytes") / _TYPICAL_TEXT_BYTES, lit(1))
        bucket_counts = members.groupBy(*keys).agg(
            ceil(F.sum(load) / self._cell_sets).alias("strips")
        )
        bucket = pmod(xxhash64("set_id"), "strips")
        cells = skew_safe_join(members, bucket_counts, keys).withColumn("strip", bucket)
        return materialize(cells.withColumn("cell", xxhash64(*keys, "strip")), "cells")

    @cached_property
    def _texts(self) -> DataFrame:
        """Cell members joined to their texts, materialized to avoid rescanning the corpus."""
        texts = self._documents.select(col("doc_id").cast("long"), _row_key(), "text")
        return materialize(
            _join_broadcast_if_small(texts, self._cells, "inner"), "texts"
        )

    def _contents(self, cells: DataFrame) -> DataFrame:
        """Return one row per cell with its ``sets`` and their texts."""
        texts = self._texts.select("doc_id", "row_key", "text")
        sets = collect_set(struct("set_id", "doc_id", "copies", "text")).alias("sets")
        return _join_broadcast_if_small(texts, cells, "inner").groupBy("cell").agg(sets)

    def _cells_with_cliques(self) -> DataFrame:
        """Reassign cells, separating the sets near each large group's core into a clique.

        Results are exact for any core, so it is computed from the group's first cell only.
        """
        config = self._forest
        is_large = col("strips") > 1
        if self._cells.filter(is_large).isEmpty():
            return self._cells

        def compute_cores(cells: pa.Array) -> pa.Array:
            return pa.array(
                [
                    find_core_shingles(_compute_shingles(c.values, config)).tobytes()
                    for c in cells
                ]
            )

        def filter_near_core(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_slices(batches):
                cores = (
                    np.frombuffer(core.as_buffer(), np.uint64) for core in batch["core"]
                )
                pairs = zip(build_shingle_sets(texts, config.shingle_words), cores)
                near_core = [is_near_core(*pair, config.threshold) for pair in pairs]
                yield batch.select(["set_id", "clique"]).filter(near_core)

        large_groups = self._texts.filter(is_large)
        first_cells = large_groups.filter("strip = 0").groupBy("leader")
        first_cells = first_cells.agg(collect_set(struct("text")).alias("sets"))
        cores = first_cells.select(
            "leader", arrow_udf(compute_cores, "binary")("sets").alias("core")
        )
        cliques = (
            skew_safe_join(large_groups, materialize(cores, "cores"), "leader")
            .selectExpr("set_id", "leader AS clique", "text", "core")
            .mapInArrow(filter_near_core, "set_id long, clique long")
            .distinct()
        )
        members = self._cells.drop("clique").join(
            materialize(cliques, "cliques"), "set_id", "left"
        )
        return self._dealt(members.fillna(_NO_CLIQUE, ["clique"]))

    def _tiles(self, cells: DataFrame) -> DataFrame:
        """Return one row per cell or cell pair that has a candidate pair not within one clique."""
        node_cells = self._nodes.join(cells, "set_id").groupBy("node", "clique", "cell")
        node_cells = materialize(
            node_cells.agg(F.max("reaches").alias("reaches")), "present"
        )
        probes = node_cells.filter("reaches").selectExpr(
            "node", "clique AS own", "cell AS other"
        )
        candidates = (
            skew_safe_join(
                probes, node_cells.select("node", "clique").distinct(), "node"
            )
            .filter((col("own") == _NO_CLIQUE) | (col("own") != col("clique")))
            .drop("own")
        )
        tiles = (
            tiled_join(candidates, node_cells.drop("reaches"), ["node", "clique"])
            .select(array_distinct(sort_array(array("cell", "other"))).alias("tile"))
            .distinct()
            .withColumn("cell", explode("tile"))
        )
        return (
            skew_safe_join(tiles, self._contents(cells), "cell")
            .repartition(task_count(tiles.sparkSession), "tile")
            .groupBy("tile")
            .agg(collect_list("sets").alias("cells"))
            .select(
                flatten("cells").alias("sets"),
                array_size(col("cells")[0]).alias("left"),
            )
        )

    def _verified(
        self,
        cells: DataFrame,
        build_columns: Callable[[pa.Array, np.ndarray], list],
        schema: str,
    ) -> DataFrame:
        """Apply ``build_columns`` to each tile's sets and thresholded similarity matrix."""
        config = self._forest
        column_names = [column.split()[0] for column in schema.split(", ")]

        def score_tile(sets: pa.StructArray, left_size: int) -> pa.RecordBatch:
            shingles = _compute_shingles(sets, config)
            left = shingles[:left_size]
            right = shingles[left_size:] or left
            scores = np.zeros((len(sets), len(sets)))
            scores[:left_size, -len(right) :] = jaccard_matrix(left, right)
            scores[scores < config.threshold] = 0
            return pa.record_batch(
                build_columns(sets, np.maximum(scores, scores.T)), column_names
            )

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _TILES_PER_BATCH):
                    tiles = zip(*batch[start : start + _TILES_PER_BATCH].columns)
                    yield pa.concat_batches(
                        [score_tile(sets.values, n.as_py()) for sets, n in tiles]
                    )

        return self._tiles(cells).mapInArrow(verify_tiles, schema)

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest id with the same shingles."""
        representatives = self._sets.select(
            "set_key", col("first.doc_id").alias("representative")
        )
        return skew_safe_join(self._rows, representatives, "set_key").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return linked representatives as ``left_id``, the larger ``right_id`` and ``similarity``.

        Output is quadratic in near-duplicate group size; :meth:`classes` only counts the links.
        """

        def extract_pairs(sets: pa.StructArray, scores: np.ndarray) -> list:
            pair_indices = np.nonzero(np.triu(scores))
            return [
                *(sets.field("doc_id").take(idx) for idx in pair_indices),
                scores[pair_indices],
            ]

        links = self._verified(
            self._cells, extract_pairs, "a long, b long, similarity double"
        )
        ids = array_sort(array("a", "b"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )

    def _classified(self) -> DataFrame:
        """Return all rows with ``links``, class ``size`` and ``keeper`` (null if unlinked)."""

        def summarize_links(sets: pa.StructArray, scores: np.ndarray) -> list:
            ids = sets.field("set_id").to_numpy()
            adjacency = scores > 0
            link_counts = adjacency @ sets.field("copies").to_numpy()
            return [
                column[link_counts > 0]
                for column in (ids, ids[find_component_roots(adjacency)], link_counts)
            ]

        cells = self._cells_with_cliques()
        verified_edges = self._verified(
            cells, summarize_links, "a long, b long, links long"
        )
        edges = materialize(verified_edges.union(_build_clique_links(cells)), "links")
        components = connected_components(edges.filter("a != b")).toDF(
            "set_id", "component"
        )
        link_counts = edges.groupBy(col("a").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        sets = (
            self._sets.join(link_counts.join(components, "set_id"), "set_id", "left")
            .withColumn("links", zeroifnull("links") + col("copies") - 1)
            .withColumn("component", coalesce("component", "set_id"))
            .filter(col("links") > 0)
        )
        sets = materialize(sets.drop("set_id", "bytes", "signature"), "linked")
        classes = sets.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("size")
        )
        sets = skew_safe_join(sets, classes, "component").drop(
            "component", "first", "copies"
        )
        return skew_safe_join(self._rows, sets, "set_key", "left")

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each document.

        A class is a connected component, identified by its smallest id. ``n_links`` counts the
        other documents that meet the similarity threshold with this one, including duplicates.
        """
        return self._classified().select(
            "doc_id",
            coalesce("keeper.doc_id", "doc_id").alias("class_id"),
            coalesce("size", lit(1)).alias("class_size"),
            zeroifnull("links").alias("n_links"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to the row with the smallest id in each class, preserving all columns."""
        duplicates = (
            self._classified()
            .filter(col("links").isNotNull())
            .groupBy(
                "row_key", (col("row_key") == col("keeper.row_key")).alias("stays")
            )
            .count()
        )
        duplicate_keys = materialize(
            duplicates.filter("NOT stays OR count > 1").drop("count"), "surplus"
        )
        keyed_df = self._documents.select(_row_key(), struct("*").alias("row"))
        repeated_survivors = _join_broadcast_if_small(
            keyed_df, duplicate_keys.filter("stays"), "left_semi"
        )
        unique_survivors = _join_broadcast_if_small(
            keyed_df, duplicate_keys, "left_anti"
        )
        return unique_survivors.unionByName(
            repeated_survivors.dropDuplicates(["row_key"])
        ).select("row.*")
