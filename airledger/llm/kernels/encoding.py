"""Tokenize texts and split the token ids into chunks that fit the maximum sequence length."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import split_batches

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_MAX_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 500

# Cache words in an Arrow table; Python objects would use several times as much memory.
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether a word with its leading space encodes to the same ids in any context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class _PlainEncoder:
    """Encoder that calls the tokenizer once per text."""

    piece_bytes = 1 << 18

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        ids = pa.array(map(self.ids_of, texts.to_pylist()), pa.list_(pa.uint32()))
        return arrays.flatten(ids), ids.offsets.to_numpy()


class _CachingWordEncoder(_PlainEncoder):
    """Encoder that produces the same ids as `_PlainEncoder` but caches them per distinct word."""

    piece_bytes = 1 << 21

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_lead_bytes = [
            ord(token.content[0])
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.starts_word = np.arange(256) > ord(" ")
        self.starts_word[[*_MULTIBYTE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False
        self.known = _WORD_CACHE_SCHEMA.empty_table()

    def _ids_by_word(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one tokenizer call, then split the ids using token byte lengths."""
        ids = np.array(self.ids_of(b"".join(words).decode()), np.uint32)
        word_offsets = arrays.lengths_to_offsets(list(map(len, words)))
        boundaries = (
            4
            * arrays.lengths_to_offsets(self.token_bytes[ids]).searchsorted(
                word_offsets
            )
        ).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip(boundaries, boundaries[1:])]

    def _learned(self, words: pa.Array) -> pa.Table:
        batchable, standalone = [], []
        for word in words.to_numpy(zero_copy_only=False):
            is_space_prefixed = (
                len(word) > 1 and word[0] == ord(" ") and self.starts_word[word[1]]
            )
            (batchable if is_space_prefixed else standalone).append(word)
        batches = (
            batchable[i : i + _WORDS_PER_CALL]
            for i in range(0, len(batchable), _WORDS_PER_CALL)
        )
        ids = map(self._ids_by_word, chain(batches, ([word] for word in standalone)))
        return pa.table(
            [batchable + standalone, list(chain.from_iterable(ids))],
            schema=_WORD_CACHE_SCHEMA,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if len(self.known) > _MAX_REMEMBERED_WORDS:
            self.known = _WORD_CACHE_SCHEMA.empty_table()
        cache_hits = self.known.filter(pc.is_in(self.known["word"], words))
        new_entries = self._learned(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        self.known = pa.concat_tables([self.known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self.starts_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _slice_bytes(data, boundaries).dictionary_encode()
        packed = self._packed_ids(words.dictionary).take(words.indices)
        offsets = arrays.lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4)
        ids = np.frombuffer(packed.buffers()[2], np.uint32, offsets[-1])
        return ids, offsets[boundaries.searchsorted(text_offsets)]


def _slice_bytes(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return the raw bytes of ``values`` between consecutive boundaries as a binary array."""
    offsets = pa.py_buffer((boundaries * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation, padding and the BPE cache disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, models.BPE):
        # The thread-local cache outlives the model, leaking a few MB per task in a reused worker.
        tokenizer.model._resize_cache(0)
    return tokenizer


def _release_memory() -> None:
    """Return freed pages to the OS; the allocators would otherwise keep them until worker exit."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def cut(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each text, append ``end_id`` and split into chunks of ``max_length`` tokens.

    The last chunk of each text may be shorter.
    """
    yield from _iter_encoded_chunks(batches, definition, end_id, max_length)
    _release_memory()


def _iter_encoded_chunks(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = _load_tokenizer(definition)
    encoder = (
        _CachingWordEncoder
        if _encodes_words_independently(tokenizer)
        else _PlainEncoder
    )(tokenizer)
    for batch in split_batches(batches, encoder.piece_bytes):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets).astype(np.int64) + 1
        n_chunks = -(-doc_tokens // max_length)
        doc_indices = arrays.parent_indices(n_chunks)
        starts = max_length * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": _slice_bytes(ids, arrays.lengths_to_offsets(lengths)),
            }
        )
