"""Score documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lower-cased and one end token appended per document. The
network predicts symbols: the end token, one symbol for each of the most frequent words, and a hash
of the last two bytes for all other words. Within a suffix bucket, a word's probability is its
add-one smoothed corpus frequency, with an extra count reserved for unseen words. This gives every
word in the corpus its own probability while keeping the network size fixed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from regilink.llm.batches import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    offsets,
    iter_row_slices,
    iter_text_slices,
)
from regilink.llm.recurrent import END, Network, NetworkShape, Trainer
from regilink.operators.joins import skew_safe_join
from regilink.sources.scratch import materialize

# Size limits for the word counts sent to tasks. Rarer and longer words are looked up by a join.
MAX_COMMON_WORDS = 250_000
_COMMON_WORD_BYTES = 48

# Symbols 1 to SUFFIX_BUCKETS are suffix hash buckets; each higher symbol represents a single word.
SUFFIX_BUCKETS = 255

# (cumulative fraction of documents, learning rate) for each training phase.
TRAINING_PHASES = ((0.3, 0.03), (1.0, 0.01))

_SLICE_BYTES = 16 << 20
_SCORING_WINDOW = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics.

    ``common`` holds the most frequent words and their counts, by descending count, and ``rare`` is
    a materialized table of all other words. ``masses`` holds the total word weight per symbol.
    """

    network: Network
    common: pa.Table
    rare: DataFrame
    masses: np.ndarray
    train_tokens: int
    distinct_tokens: int


def _tokenize_rows(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    chunks = (
        TokenizedTexts(texts, WHITESPACE_TRANSLATION)
        for _, texts in iter_text_slices([batch])
    )
    words, counts = zip(*((chunk.strings(), chunk.counts) for chunk in chunks))
    return pa.concat_arrays(words), offsets(np.concatenate(counts))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    byte_offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    last_pos = byte_offsets[1:] - 1
    return (
        data[last_pos] * np.int16(31)
        + data[np.maximum(last_pos - 1, byte_offsets[:-1])]
    ) % SUFFIX_BUCKETS + 1


def _lookup_ranks(words: pa.Array, vocab: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()


def _encode_symbols(words: pa.Array, ranks: np.ndarray, vocab_size: int) -> np.ndarray:
    return np.where(
        ranks < vocab_size, ranks + SUFFIX_BUCKETS + 1, _hash_suffixes(words)
    ).astype(np.uint16)


def _count_words(documents: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words, counts = _tokenize_rows(batch)[0].value_counts().flatten()
            yield pa.record_batch(
                {"word": words, "ending": _hash_suffixes(words), "count": counts}
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word binary, ending short, count long"
    )
    word_counts = partial_counts.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    return materialize(word_counts, "words")


def _split_counts(
    word_counts: DataFrame, max_common_words: int
) -> tuple[pa.Table, DataFrame]:
    """Collect at most ``max_common_words`` of the most frequent words; leave the rest distributed.

    The cutoff comes from a histogram of word counts, which has fewer than sqrt(2 * tokens) rows.
    """
    is_short = octet_length("word") <= _COMMON_WORD_BYTES
    histogram = (
        word_counts.filter(is_short)
        .groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["words"].to_numpy()) > max_common_words
    is_common = is_short & (
        col("count") > int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    )
    common = (
        word_counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return common, word_counts.filter(~is_common).select("word", "count")


def _train_and_average(
    network: Network,
    documents: DataFrame,
    vocab: pa.ChunkedArray,
    learning_rate: float,
    bptt_steps: int,
    batch_size: int,
) -> Network:
    """Train a copy of the network per partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, learning_rate, bptt_steps, batch_size)
        num_tokens = 0
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            words, doc_offsets = _tokenize_rows(batch)
            stream = np.insert(
                _encode_symbols(words, _lookup_ranks(words, vocab), len(vocab)),
                doc_offsets[1:],
                END,
            )
            trainer.learn(stream)
            num_tokens += len(stream)
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [num_tokens], "weights": [trainer.network.flat]}
            )

    averaged = (
        documents.select("text")
        .mapInArrow(train_partition, "tokens long, weights array<float>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(expr("float(sum(double(weight) * tokens) / sum(tokens)) AS weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Network(network.shape, averaged["weight"].to_numpy())
        if len(averaged)
        else network
    )


def train_language_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    bptt_steps: int = 16,
    batch_size: int = 256,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the network on them for one epoch.

    Documents are assigned to phases by a hash of ``doc_id``. In each phase, every task trains on
    its partition in ``batch_size`` parallel sequences, truncating backpropagation after
    ``bptt_steps`` steps, and the tasks' weights are averaged. Null text is treated as empty, and
    rows are not deduplicated. Empty input yields a uniform distribution over symbols.
    """
    if not SUFFIX_BUCKETS < shape.symbols <= 1 << 16:
        raise ValueError(
            f"The network needs more than {SUFFIX_BUCKETS} symbols and at most 65,536."
        )
    word_counts = _count_words(documents)
    common, rare = _split_counts(word_counts, max_common_words)
    vocab = common[: shape.symbols - SUFFIX_BUCKETS - 1]
    num_docs = documents.count()
    suffix_stats = (
        word_counts.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    )
    suffix_ids, token_counts, distinct_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )

    masses = np.ones(shape.symbols)
    masses[END] += num_docs
    masses[suffix_ids] += token_counts + distinct_counts
    np.subtract.at(masses, vocab["ending"].to_numpy(), vocab["count"].to_numpy() + 1)
    masses[SUFFIX_BUCKETS + 1 :][: len(vocab)] += vocab["count"].to_numpy()

    network = Network.from_counts(shape, masses)
    phase_start = 0.0
    hash_fraction = pmod(xxhash64("doc_id"), lit(1000)) / 1000
    for phase_end, lr in TRAINING_PHASES:
        phase_docs = documents.filter(
            (hash_fraction >= phase_start) & (hash_fraction < phase_end)
        )
        network = _train_and_average(
            network, phase_docs, vocab["word"], lr, bptt_steps, batch_size
        )
        phase_start = phase_end
    totals = int(token_counts.sum()) + num_docs, int(distinct_counts.sum()) + min(
        num_docs, 1
    )
    return LanguageModel(network, common.drop_columns("ending"), rare, masses, *totals)


def compute_log_likelihoods(
    network: Network, stream: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each document's full symbol sequence.

    Whole documents are packed into sequences about as long as the longest document. These are
    scored as a batch, a window at a time, carrying the hidden state forward to preserve context.
    """
    lengths = np.diff(doc_offsets)
    sequence_heap = [
        (0, row) for row in range(min(-(-len(stream) // lengths.max()), 512))
    ]
    doc_spans = {}
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        offset, row = sequence_heap[0]
        doc_spans[doc_idx] = row, slice(offset, offset + int(lengths[doc_idx]))
        heapq.heapreplace(sequence_heap, (offset + int(lengths[doc_idx]), row))
    packed = np.full((len(sequence_heap), max(sequence_heap)[0] + 1), END, stream.dtype)
    inputs, targets = packed[:, :-1], packed[:, 1:]
    for doc_idx, span in doc_spans.items():
        targets[span] = stream[doc_offsets[doc_idx] : doc_offsets[doc_idx + 1]]

    log_probs = np.empty(targets.shape, np.float32)
    state = np.zeros((len(sequence_heap), network.shape.hidden), np.float32)
    for start in range(0, targets.shape[1], _SCORING_WINDOW):
        window = slice(start, start + _SCORING_WINDOW)
        window_log_probs, state = network.log_probabilities(
            inputs[:, window].T, targets[:, window].T, state
        )
        log_probs[:, window] = window_log_probs.T
    return np.array(
        [log_probs[doc_spans[i]].sum(dtype=np.float64) for i in range(len(lengths))]
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document, with the log10 probability of its full ``text`` as ``score``.

    The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (an add-one unigram baseline) and ``perplexity``. Null or blank
    text is scored as a single end token. Duplicate rows are preserved; other columns are ignored.
    """
    network = model.network
    common = model.common
    masses = model.masses
    vocab_size = min(network.shape.symbols - SUFFIX_BUCKETS - 1, len(common))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_weights = np.append(np.log10(common["count"].to_numpy() + 1.0), 0)
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            words, doc_offsets = _tokenize_rows(batch)
            ranks = _lookup_ranks(words, common["word"])
            stream = np.insert(
                _encode_symbols(words, ranks, vocab_size), doc_offsets[1:], END
            )
            stream_offsets = doc_offsets + np.arange(len(doc_offsets))
            # P(token | symbol) = token weight / symbol mass.
            log_mass = np.add.reduceat(np.log10(masses)[stream], stream_offsets[:-1])
            common_log_weight = np.add.reduceat(
                log_weights[np.insert(ranks, doc_offsets[1:], -1)], stream_offsets[:-1]
            )
            rare_indices = np.flatnonzero(ranks == len(common))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(doc_offsets),
                    "unweighted": compute_log_likelihoods(
                        network, stream, stream_offsets
                    )
                    / log(10)
                    - log_mass,
                    "common_weight": common_log_weight,
                    "rare": pa.ListArray.from_arrays(
                        rare_indices.searchsorted(doc_offsets), words.take(rare_indices)
                    ),
                }
            )

    schema = "doc_id long, n_words long, unweighted double, common_weight double, rare array<binary>"
    scored = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scored"
    )
    rare_word_stats = (
        skew_safe_join(
            scored.select("row", explode("rare").alias("word")), model.rare, "word"
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_weight")
        )
    )
    num_tokens = col("n_words") + 1
    num_train_docs = int(masses[END]) - 1
    num_known = col("n_common") + zeroifnull("rare_known") + min(num_train_docs, 1)
    total_log_weight = (
        col("common_weight") + zeroifnull("rare_weight") + log10(num_train_docs + 1)
    )
    unigram_normalizer = model.train_tokens + model.distinct_tokens + 1
    return (
        scored.withColumn("n_common", col("n_words") - array_size("rare"))
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            num_known.alias("n_known"),
            lit(model.train_tokens).cast("long").alias("train_tokens"),
            (total_log_weight - num_tokens * log10(unigram_normalizer)).alias(
                "base_score"
            ),
            (total_log_weight + col("unweighted")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )
