"""Token ids of whole texts, from a ``tokenizers`` file."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from regilink.llm.batches import (
    to_binary_array,
    offsets,
    iter_row_slices,
    iter_text_slices,
)

# Within this much text, each distinct word is encoded only once.
_SHARED_BYTES = 20 << 20

# A worker remembers the ids of this much of the distinct text that it has met last.
_CACHE_BYTES = 10 << 20

_CHUNKS_PER_CALL = 512


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _find_chunk_bounds(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Places where the byte-level pre-tokenizer splits, whatever stands further left or right.

    They lie between a visible character and a space or line feed, after a lone line feed, and
    between a small letter and a comma or full stop.
    """
    byte = np.frombuffer(data, np.uint8)
    # The two-byte characters from U+00C0 on include no white space.
    lead = (byte >= 0xC3) & (byte < 0xE0)
    visible = ((byte > ord(" ")) & (byte <= ord("~"))) | lead
    visible[1:] |= lead[:-1]
    feed = byte == ord("\n")
    small = (byte >= ord("a")) & (byte <= ord("z"))
    # From U+00DF to U+00FF, only the division sign is no small letter.
    small[1:] |= (byte[:-1] == 0xC3) & (byte[1:] >= 0x9F) & (byte[1:] != 0xB7)

    cut = np.zeros(len(byte) + 1, bool)
    cut[1:-1] = visible[:-1] & (feed | (byte == ord(" ")))[1:]
    cut[1:-1] |= small[:-1] & ((byte == ord(",")) | (byte == ord(".")))[1:]
    cut[2:-1] |= visible[:-2] & feed[1:-1] & visible[2:]
    cut[text_bounds] = True
    return np.flatnonzero(cut)


class _ChunkEncoder:
    """The tokenizer of one worker process, with a bounded memory of what it has encoded."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def _encoded(self, chunks: pa.Array) -> pa.ListArray:
        parts = [np.zeros(0, np.uint32)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            some = (
                chunks[start : start + _CHUNKS_PER_CALL].cast(pa.string()).to_pylist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [some], is_pretokenized=True, add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(parts)
        # Every byte is in exactly one token, so byte counts tell where each chunk's ids end.
        chunk_ends = offsets(pc.binary_length(chunks).to_numpy())
        bounds = np.searchsorted(offsets(self._token_bytes[ids]), chunk_ends)
        return pa.ListArray.from_arrays(bounds, ids)

    def ids(self, chunks: pa.Array) -> pa.ListArray:
        """The ids of distinct chunks. Only those that are not remembered reach the tokenizer."""
        known, known_ids = self._known
        places = pc.index_in(known, chunks).fill_null(-1).to_numpy()
        met = places >= 0
        is_new = np.ones(len(chunks), bool)
        is_new[places[met]] = False
        ids = pa.concat_arrays(
            [known_ids.filter(met), self._encoded(chunks.filter(is_new))]
        )
        ids = ids.take(
            np.argsort(np.concatenate([places[met], np.flatnonzero(is_new)]))
        )

        older = np.flatnonzero(~met)
        room = _CACHE_BYTES - chunks.total_values_length
        older = older[np.cumsum(pc.binary_length(known).to_numpy()[older]) <= room]
        if room >= 0:
            recent = zip((chunks, ids), self._known)
            self._known = tuple(
                pa.concat_arrays([own, old.take(older)]) for own, old in recent
            )
        return ids


@lru_cache(maxsize=1)
def _get_chunk_encoder(definition: str) -> _ChunkEncoder:
    return _ChunkEncoder(definition)


class Encoder:
    """A byte-level BPE tokenizer that can be sent to tasks; only the caller needs its file.

    The strings of special tokens are ordinary text, so no text can forge a separator.
    """

    def __init__(self, path: str | None = None) -> None:
        self._definition = Path(path or default_tokenizer()).read_text("utf-8")
        settings = json.loads(self._definition)
        splitter = settings["pre_tokenizer"] or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        extra_words = not all(token["special"] for token in settings["added_tokens"])
        if (
            settings["normalizer"]
            or extra_words
            or not plain.items() <= splitter.items()
        ):
            raise ValueError(
                "The tokenizer must be byte-level BPE without a normaliser."
            )

    def encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """A few rows at a time, the unsigned 32-bit ids of their texts, and the texts' bounds."""
        for many in iter_row_slices(batches, _SHARED_BYTES):
            slices, chunks = [], []
            for rows, texts in iter_text_slices([many]):
                data = b"".join(texts)
                text_bounds = offsets(list(map(len, texts)))
                cuts = _find_chunk_bounds(data, text_bounds)
                slices.append((rows, np.searchsorted(cuts, text_bounds)))
                chunks.append(to_binary_array(data, cuts).dictionary_encode())
            chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
            distinct = _get_chunk_encoder(self._definition).ids(chunks[0].dictionary)
            for (rows, first_chunks), own in zip(slices, chunks):
                ids = distinct.take(own.indices)
                bounds = ids.offsets.to_numpy()[first_chunks].astype(np.int64)
                yield rows, ids.flatten().to_numpy(), bounds
