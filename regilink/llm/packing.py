"""Pack documents into fixed-length training sequences, splitting only oversized documents."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from regilink.llm.batches import (
    to_binary_array,
    offsets,
    segment_ids,
    segment_positions,
)
from regilink.llm.bin_packing import GROUPS, BinLayout, plan_bins
from regilink.llm.prefix_sums import with_running_total
from regilink.llm.tokens import Encoder
from regilink.operators.joins import task_count
from regilink.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    documents: DataFrame,
    encoder: Encoder,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into chunks of at most ``capacity``.

    Each row has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be partial.
    A null or empty text yields one single-token chunk. Duplicate rows are preserved; other columns
    are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in encoder.encoded(batches):
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // capacity)
            row_idx = segment_ids(chunk_counts)
            chunk_idx = segment_positions(chunk_counts)
            end = (
                token_counts[row_idx]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(end, capacity)
            ids_with_eos = np.insert(
                ids.astype("<u4", copy=False), bounds[1:], eos_token_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids_with_eos, offsets(length) * ids_with_eos.itemsize
                    ),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_placement_table(plan: Counter[BinLayout]) -> pa.Table:
    """Build a lookup from chunk length and rank within that length to a sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(layout).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    names = ["length", "_first_rank", "_end_rank", "_each", "_sequence", "_offset"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def place_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, num_groups: int = GROUPS
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding ``sequence_id`` and ``offset``.

    A single plan for the whole corpus is built by linear grouping on the chunk length histogram.
    The plan lists layouts rather than sequences, so ``capacity`` bounds the data collected and
    broadcast. Each chunk is placed by its rank among chunks of the same length.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row, including
    duplicates, gets a distinct position. Existing columns with either output name are overwritten.
    """
    keyed_df = chunks.select(
        struct("*").alias("row"),
        col("length").cast("long"),
        xxhash64(monotonically_increasing_id()).alias("ticket"),
    )
    keyed_df = materialize(keyed_df, "pieces")
    counts = dict(keyed_df.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_bins(counts, capacity, num_groups))
    )

    stripe_bits = 64 - task_count(chunks.sparkSession).bit_length()
    ranked = with_running_total(
        keyed_df.withColumn("one", lit(1)),
        "_rank",
        "one",
        ["length"],
        "ticket",
        stripe_bits,
    )
    placed_chunks = ranked.join(broadcast(placements), "length").filter(
        "_first_rank <= _rank AND _rank < _end_rank"
    )
    row = (
        col("row")
        .withField("sequence_id", expr("_sequence + (_rank - _first_rank) div _each"))
        .withField("offset", expr("_offset + (_rank - _first_rank) % _each * length"))
    )
    return placed_chunks.select(row.alias("row")).select("row.*")


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and chunk metadata in ``pieces``."""
    chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        placed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )
