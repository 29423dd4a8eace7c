"""Find and remove benchmark contamination by streaming documents through a suffix automaton.

Texts are split into words on ASCII whitespace, control characters and punctuation, with A-Z
lowercased. A match counts if it is at least ``window`` words long or covers the whole of a shorter
benchmark item.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    lit,
    sha2,
    struct,
    unhex,
)

from regilink.llm.automaton import SuffixAutomaton
from regilink.llm.batches import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    iter_text_slices,
)
from regilink.llm.prefix_sums import with_running_total
from regilink.operators.joins import skew_safe_join
from regilink.sources.scratch import materialize

WINDOW = 10

# Documents with more than this fraction of their words in matches are dropped instead of cleaned.
MAX_COVERAGE = 0.5

# Limits the data shipped to tasks: an automaton covers at most this much item text, plus one item.
MAX_AUTOMATON_BYTES = 2_000_000

_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, longest_match: bigint,"
    " spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>, mended: string>"
)


class _BenchmarkMatcher:
    """A suffix automaton over a set of benchmark items, with their vocabulary and ids."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(
            items["text"].cast(pa.binary()).to_pylist(), PUNCTUATION_TRANSLATION
        )
        encoded = words.strings().dictionary_encode()
        word_ids = [
            part.tolist()
            for part in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.shortest_window = words.counts[words.counts > 0].min(initial=window)
        self.automaton = SuffixAutomaton(word_ids, len(self.vocabulary), window)

    def _runs(self, words: TokenizedTexts) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, offset and word ids of each in-vocabulary run that fits a window.

        An out-of-vocabulary word resets the automaton to its root, so the runs are independent.
        """
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = np.insert(word_ids, words.bounds, -1)
        text_starts = words.bounds + np.arange(len(words.bounds)) + 1
        breaks = np.flatnonzero(word_ids < 0)
        long_runs = np.flatnonzero(np.diff(breaks) > self.shortest_window)
        starts = breaks[long_runs] + 1
        ends = breaks[long_runs + 1]
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        for text_idx, start, end in zip(
            text_indices.tolist(), starts.tolist(), ends.tolist()
        ):
            yield text_idx, start - int(text_starts[text_idx]), word_ids[
                start:end
            ].tolist()

    def add_findings(self, texts: list[bytes], results: list[dict]) -> list[dict]:
        """Merge each text's matches into the ``results`` from other automata, in place."""
        words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
        states_by_text: dict[int, set[int]] = {}
        for text_idx, offset, word_ids in self._runs(words):
            result = results[text_idx]
            for start, end, state, length in self.automaton.windows(word_ids):
                result["spans"].append({"start": offset + start, "end": offset + end})
                result["longest_match"] = max(result["longest_match"], length)
                states_by_text.setdefault(text_idx, set()).add(state)
        for text_idx, (result, n_words) in enumerate(
            zip(results, words.counts.tolist())
        ):
            result["n_words"] = n_words
            if not result["spans"]:
                continue
            matched_states = states_by_text.get(text_idx, ())
            ids = {
                self.item_ids[item]
                for state in matched_states
                for item in self.automaton.items_of[state]
            }
            result["item_ids"] = sorted(ids.union(result["item_ids"]) - {None})
            result["spans"] = _merge_spans(result["spans"])
            result["n_hit"] = sum(
                span["end"] - span["start"] for span in result["spans"]
            )
            ranges = (
                words.byte_range(text_idx, span["start"], span["end"])
                for span in result["spans"]
            )
            result["mended"] = _remove_ranges(texts[text_idx], ranges)
        return results


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_ranges(text: bytes, ranges: Iterable[tuple[int, int]]) -> str:
    bounds = [0, *chain.from_iterable(ranges), len(text)]
    kept_segments = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return b"".join(kept_segments).decode(errors="replace")


def _build_matchers(
    benchmark: DataFrame, window: int, automaton_bytes: int
) -> Iterator[_BenchmarkMatcher]:
    """Shard the benchmark by ``automaton_bytes`` and yield one matcher per shard (at least one)."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    items = items.distinct().selectExpr(
        "*", "octet_length(text) AS size", "xxhash64(text) AS key"
    )
    items = with_running_total(items, "before", "size", [], "key", stripe_bits=56)
    items = items.withColumn("part", floor(col("before") / automaton_bytes))
    items = materialize(items, "items")
    for shard in range((items.agg(F.max("part")).first()[0] or 0) + 1):
        yield _BenchmarkMatcher(items.filter(col("part") == shard).toArrow(), window)


def _with_matches(matcher: _BenchmarkMatcher, text: Column, results: Column) -> Column:
    def match_batch(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        slices = iter_text_slices(
            [pa.record_batch({"text": texts, "earlier": prior_results})]
        )
        parts = (
            matcher.add_findings(slice_texts, rows["earlier"].to_pylist())
            for rows, slice_texts in slices
        )
        return pa.concat_arrays([pa.array(part, prior_results.type) for part in parts])

    return arrow_udf(match_batch, _CONTAMINATION_SCHEMA).asNondeterministic()(
        text, results
    )


def _empty_match_result() -> Column:
    return expr(
        f"cast(struct(0, 0, 0, array(), array(), NULL) AS {_CONTAMINATION_SCHEMA})"
    )


def _text_key(text_col: str) -> Column:
    return unhex(sha2(coalesce(text_col, lit("")), 256)).alias("text_key")


def _materialize_matches(documents: DataFrame, matcher: _BenchmarkMatcher) -> DataFrame:
    """Materialize one automaton's matches by ``text_key``, omitting documents with no match."""
    result = _with_matches(matcher, col("text"), _empty_match_result()).alias("found")
    contaminated = documents.select("text", result).filter("found.n_hit > 0")
    matches = contaminated.select(
        _text_key("text"), "found.longest_match", "found.spans", "found.item_ids"
    )
    return materialize(matches.distinct(), "matches")


def _aggregate_matches(matches: list[DataFrame]) -> DataFrame:
    """Combine the matches of several automata into one ``found`` struct per ``text_key``."""
    result = _empty_match_result().withField("longest_match", F.max("longest_match"))
    for name in ("spans", "item_ids"):
        result = result.withField(name, flatten(collect_list(name)))
    aggregated = (
        reduce(DataFrame.union, matches).groupBy("text_key").agg(result.alias("found"))
    )
    return materialize(aggregated, "matches")


def _match_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, automaton_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its match result in ``found``.

    Each automaton scans the texts once. All but one materialize only their matches, and the final
    one merges in its own, so the corpus is never written regardless of the number of automata.
    """
    matchers = _build_matchers(benchmark, window, automaton_bytes)
    final_matcher = next(matchers)
    rows = documents.select(struct("*").alias("row"))
    prior_results = _empty_match_result()
    if matches := [_materialize_matches(documents, matcher) for matcher in matchers]:
        keyed = rows.select("row", _text_key("row.text"))
        rows = skew_safe_join(keyed, _aggregate_matches(matches), "text_key", "left")
        prior_results = coalesce("found", prior_results)
    return rows.select(
        "row",
        _with_matches(final_matcher, col("row.text"), prior_results).alias("found"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return one row per document describing where its ``text`` matches benchmark item ``text``.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside matches), ``longest_match``,
    ``spans`` (merged ranges of word positions, end exclusive), ``item_ids`` (sorted as strings) and
    ``mended`` (the text with the spans removed; null if there are none). The result does not depend
    on ``automaton_bytes``. Documents are not shuffled if all items fit in one automaton, and are
    shuffled at most once otherwise.

    A null text has no words, and an item without words matches nothing. Items with a null id match
    but are not listed; duplicate ids are listed once. Duplicate documents are preserved. Other
    columns are ignored.
    """
    return _match_documents(documents, benchmark, window, automaton_bytes).select(
        "row.doc_id", "found.*"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from each document's ``text``.

    A document is dropped if the spans cover more than ``max_coverage`` of its words (at 0, if it
    has any match). It is also dropped if removing a span creates a new match, so the output has no
    matches. Clean documents, null and empty texts and all other columns pass through unchanged.

    The corpus is scanned twice, so that only the modified documents need to be materialized.
    """
    rows = _match_documents(documents, benchmark, window, automaton_bytes)
    n_hit = col("found.n_hit")
    cleanable = rows.filter(
        (n_hit > 0) & (n_hit <= max_coverage * col("found.n_words"))
    )
    cleaned_row = col("row").withField("text", col("found.mended"))
    cleaned = materialize(cleanable.select(cleaned_row.alias("row")), "mended").select(
        "row.*"
    )
    rechecked = _match_documents(cleaned, benchmark, window, automaton_bytes)
    return rows.union(rechecked).filter(n_hit == 0).select("row.*")
