"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each unit vector is split into two subvectors, each quantised with its own codebook. The pair of
codes is the vector's cell. A query probes cells by summed distance and reranks their entries.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id
is null, or if its vector is null, zero, or has a null or non-finite component. Short vectors are
zero-padded. An id with multiple vectors is scored by its nearest one.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from regilink.llm.batches import offsets, segment_ids, segment_positions
from regilink.llm.folds import hash_sample
from regilink.operators.joins import skew_safe_join, task_count
from regilink.operators.ordering import top_per_group
from regilink.sources.scratch import materialize

# The codebooks are fitted on at most this many vectors. Every vector is indexed.
MAX_TRAINING_ROWS = 20_000

# Maximum codebook size. The cell-size table sent to tasks has up to MAX_CENTROIDS ** 2 entries.
MAX_CENTROIDS = 1_024

TARGET_RECALL = 0.98
CALIBRATION_QUERIES = 256

# Approximate numbers of entries and queries that a task reranks at a time.
PAGE_ROWS = 4_096
BLOCK_QUERIES = 1_024

_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_RESULT_SPARK_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a finite, non-zero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least ``width`` columns.

    Each row is scaled by a power of two, which prevents overflow without adding rounding error.
    """
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[segment_ids(lengths), segment_positions(lengths)] = np.asarray(
        pc.list_flatten(vectors)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _split_subvectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    unit_vectors = matrix[:, :width] / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.array(np.hsplit(unit_vectors, 2))


def _centroid_distances(subvectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return squared distances minus the subvector's squared norm, shaped (2, vectors, centroids)."""
    return (codebooks**2).sum(axis=2)[:, None] - 2 * subvectors @ codebooks.swapaxes(
        1, 2
    )


def _fit_codebooks(
    subvectors: np.ndarray, num_centroids: int, iterations: int = 12
) -> np.ndarray:
    """Fit one codebook per subspace with k-means (Lloyd's algorithm)."""
    if not subvectors.shape[1]:
        return np.zeros((2, 1, subvectors.shape[2]))
    codebooks = subvectors[
        :, np.random.default_rng(0).permutation(subvectors.shape[1])[:num_centroids]
    ]
    for _ in range(iterations):
        blocks = np.array_split(
            subvectors, ceil(subvectors.shape[1] / PAGE_ROWS), axis=1
        )
        assignments = np.hstack(
            [_centroid_distances(block, codebooks).argmin(axis=2) for block in blocks]
        )
        for codebook, points, codes in zip(codebooks, subvectors, assignments):
            sums = np.zeros_like(codebook)
            sizes = np.bincount(codes, minlength=len(codebook))
            np.add.at(sums, codes, points)
            codebook[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codebooks


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield cells by ascending summed centroid distance, using the multi-sequence algorithm.

    The heap holds only the frontier of the grid of sorted centroids, so a search that stops early
    skips most cells.
    """
    rows, columns = (
        np.argsort(dists, kind="stable").tolist()
        for dists in (first_dists, second_dists)
    )
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """The two codebooks, the cell sizes, and the materialized ``entries`` with their ``cell``."""

    codebooks: np.ndarray
    cell_sizes: np.ndarray
    entries: DataFrame

    @property
    def width(self) -> int:
        """The number of vector dimensions covered by the codebooks."""
        return 2 * self.codebooks.shape[2]


def build_index(
    vectors: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> MultiIndex:
    """Fit codebooks on at most ``max_training_rows`` vectors and assign every vector to a cell."""
    vectors = filter_valid_vectors(vectors)
    num_vectors, max_length = vectors.agg(
        count("*"), F.max(array_size("embedding"))
    ).first()
    width = 2 * ceil((max_length or 1) / 2)
    sample = hash_sample(
        vectors, ["vec_id", "embedding"], max_training_rows, num_vectors
    ).toArrow()
    subvectors = _split_subvectors(sample.sort_by("vec_id")["embedding"], width)
    codebooks = _fit_codebooks(
        subvectors, min(ceil(sqrt(num_vectors) / 4), MAX_CENTROIDS)
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        first_codes, second_codes = _centroid_distances(
            _split_subvectors(embeddings, width), codebooks
        ).argmin(axis=2)
        return pa.array(first_codes * codebooks.shape[1] + second_codes)

    entries = vectors.withColumn("cell", arrow_udf(assign_cells, "long")("embedding"))
    entries = materialize(entries, "index")
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.shape[1] ** 2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def _rerank(queries: pa.Table, entries: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's ``k`` nearest ids, restricted to its ``cells`` if that column exists."""
    if not len(queries) or not len(entries):
        return _RESULT_ARROW_SCHEMA.empty_table()
    entries = entries.sort_by("cell")
    query_vecs, entry_vecs = (
        _to_scaled_matrix(table["embedding"], width) for table in (queries, entries)
    )
    query_norms, entry_norms = (
        np.sqrt((vecs * vecs).sum(axis=1)) for vecs in (query_vecs, entry_vecs)
    )
    query_vecs, ids = query_vecs[:, :width], entries["vec_id"].to_numpy()

    if "cells" in queries.column_names:
        approx_scores = np.full((len(query_vecs), len(entry_vecs)), -np.inf)
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        query_rows = segment_ids(pc.list_value_length(queries["cells"]).to_numpy())[
            order
        ]
        cells, group_starts = np.unique(probed_cells[order], return_index=True)
        spans = np.searchsorted(entries["cell"].to_numpy(), [cells, cells + 1])
        for rows, start, end in zip(np.split(query_rows, group_starts[1:]), *spans):
            approx_scores[rows, start:end] = query_vecs[rows] @ entry_vecs[start:end].T
    else:
        approx_scores = query_vecs @ entry_vecs.T
    approx_scores /= entry_norms

    # A matrix product may round equal vectors differently, so rescore top candidates individually.
    results = []
    num_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
    for row, query_id in enumerate(queries["query_id"].to_pylist()):
        scores = np.where(ids == query_id, -np.inf, approx_scores[row])
        candidates = np.flatnonzero(
            scores > np.partition(scores, -num_candidates)[-num_candidates] - 1e-9
        )
        cosines = (entry_vecs[candidates] * query_vecs[row]).sum(axis=1) / (
            entry_norms[candidates] * query_norms[row]
        )
        ranking = np.lexsort((ids[candidates], -cosines))
        top_k = ranking[
            np.sort(np.unique(ids[candidates][ranking], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates][top_k], cosines[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), schema=_RESULT_ARROW_SCHEMA
    )


def _nearest(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def calibrate_search_budget(
    index: MultiIndex,
    k: int,
    recall: float = TARGET_RECALL,
    num_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Estimate how many entries a search must scan to reach the target ``recall`` at ``k``.

    Ground truth comes from a brute-force search, using a sample of indexed vectors as queries.
    Clustered data needs a small budget, while data without cluster structure needs a large one.
    """
    width = index.width
    num_vectors = int(index.cell_sizes.sum())
    sample = hash_sample(
        index.entries, ["vec_id", "embedding"], num_queries, num_vectors
    )
    sample = sample.select(col("vec_id").alias("query_id"), "embedding").toArrow()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(sample, pa.table(batch), k, width).to_batches()

    ground_truth = broadcast(
        _nearest(index.entries.mapInArrow(brute_force_search, _RESULT_SPARK_SCHEMA), k)
    )
    neighbour_cells = (
        index.entries.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("cell"))
    )
    query_ids, _, cells = (
        column.to_numpy() for column in neighbour_cells.toArrow().columns
    )

    scan_counts = []
    distances = _centroid_distances(
        _split_subvectors(sample["embedding"], width), index.codebooks
    )
    for query_id, first_dists, second_dists in zip(
        sample["query_id"].to_pylist(), *distances
    ):
        cell_dists = np.add.outer(first_dists, second_dists).ravel()
        scan_counts += [
            index.cell_sizes[cell_dists < cell_dists[c]].sum()
            for c in cells[query_ids == query_id]
        ]
    return int(np.quantile(scan_counts or [0], recall, method="higher")) + 1


def _build_probes(
    index: MultiIndex, queries: DataFrame, k: int, search_budget: int, page_rows: int
) -> DataFrame:
    """Return one row per query and probed page, listing the ``cells`` to probe in that page."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    width = index.width

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_offsets = offsets(cell_sizes)
        size_by_cell = cell_sizes.tolist()
        for batch in filter(len, batches):
            distances = _centroid_distances(
                _split_subvectors(batch["embedding"], width), codebooks
            )
            for row, (first_dists, second_dists) in enumerate(zip(*distances)):
                cells, num_entries = [], 0
                for cell in filter(
                    size_by_cell.__getitem__,
                    cells_by_distance(first_dists, second_dists),
                ):
                    cells.append(cell)
                    num_entries += size_by_cell[cell]
                    if num_entries >= search_budget and len(cells) > k:
                        break
                cells = np.sort(np.array(cells, np.int32))
                first_page = cell_offsets[cells] // page_rows
                pages_per_cell = (
                    (cell_offsets[cells + 1] - 1) // page_rows - first_page + 1
                )
                pages = np.repeat(first_page, pages_per_cell) + segment_positions(
                    pages_per_cell
                )
                pages, counts = np.unique(pages, return_counts=True)
                cells_by_page = pa.ListArray.from_arrays(
                    offsets(counts), np.repeat(cells, pages_per_cell)
                )
                query_rows = batch.take(np.full(len(pages), row))
                yield query_rows.append_column("page", pa.array(pages)).append_column(
                    "cells", cells_by_page
                )

    queries = filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    schema = f"{queries.schema.toDDL()}, page long, cells array<int>"
    repartitioned = queries.repartition(
        task_count(queries.sparkSession), "query_id", "embedding"
    )
    return materialize(
        repartitioned.distinct().mapInArrow(generate_probes, schema), "probes"
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    search_budget: int | None = None,
    page_rows: int = PAGE_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours.

    The output has ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``. A query's own
    id is excluded, and ties go to the smaller id. Each query probes whole cells until it has
    scanned at least ``search_budget`` entries, by default set by :func:`calibrate_search_budget`.

    Cells are concatenated and split into pages, so a large cell spans several pages. Queries are
    sent only to the pages they probe, and the queries for a hot page are split into blocks.
    """
    spark = queries.sparkSession
    width = index.width
    cell_sizes = index.cell_sizes
    probes = _build_probes(
        index, queries, k, search_budget or calibrate_search_budget(index, k), page_rows
    )
    block_counts = probes.groupBy("page").agg(
        F.ceil(count("*") / block_queries).alias("blocks")
    )

    def assign_pages(cells: pa.Array, row_hashes: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array(
            (offsets(cell_sizes)[cells] + row_hashes.to_numpy() % cell_sizes[cells])
            // page_rows
        )

    def rerank_block(query_block: pa.Table, page_entries: pa.Table) -> pa.Table:
        return _rerank(query_block, page_entries, k, width)

    row_hash = xxhash64("vec_id", "_metadata.row_index")
    entries = index.entries.withColumn(
        "page", arrow_udf(assign_pages, "long")("cell", row_hash)
    )
    cogroup_inputs = (
        (probes, pmod(xxhash64("query_id"), "blocks")),
        (entries, explode(sequence(lit(0), col("blocks") - 1))),
    )
    grouped_queries, grouped_entries = (
        skew_safe_join(df, block_counts, "page")
        .select(*(col(name).alias(name) for name in df.columns), block.alias("block"))
        .repartition(task_count(spark), "page", "block")
        .groupBy("page", "block")
        for df, block in cogroup_inputs
    )
    return _nearest(
        grouped_queries.cogroup(grouped_entries).applyInArrow(
            rerank_block, _RESULT_SPARK_SCHEMA
        ),
        k,
    )
