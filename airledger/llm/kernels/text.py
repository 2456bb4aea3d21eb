"""Utilities for splitting record batches into size-limited chunks and tokenising text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airledger.llm.kernels.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Matches tokens that need no surrounding whitespace: numbers, other non-word characters, and
# single characters of scripts that are written without spaces.
_STANDALONE_TOKEN_PATTERN = (
    r"\pN+(?:[.,]\pN+)*|[^\pL\pM]|[\p{Han}\p{Hiragana}\p{Katakana}]"
)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = 1 << 20,
    max_rows: int = 10_000,
    columns: tuple[str, ...] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size and row count. A row over ``max_bytes`` gets its own chunk."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[column]).to_numpy() for column in columns
        )
        offsets, start = lengths_to_offsets(row_bytes), 0
        while start < len(batch):
            n_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def holds(mask: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return mask.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenised texts. Text ``i`` spans positions ``offsets[i]`` to ``offsets[i + 1]``.

    Tokens are dictionary-encoded as indices into ``vocabulary``, so string operations run once per
    distinct token, and two tokens are equal if and only if their ``ids`` are.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return parent_indices(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash of each token that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` tokens that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its token offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, (positions - self.offsets[text_indices]).astype(np.int32)

    def where(self, mask: np.ndarray) -> Tokens:
        """Filter the tokens by a boolean mask."""
        return Tokens(
            self.vocabulary, self.ids[mask], lengths_to_offsets(mask)[self.offsets]
        )

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the tokens at ``positions`` with spaces, ``lengths[i]`` tokens for string ``i``."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.ids[positions]), lengths), " "
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace without normalising the words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = parts.flatten().dictionary_encode()
    words = Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(list_lengths(parts)),
    )
    empty_id = pc.index(words.vocabulary, "").as_py()
    return words if empty_id < 0 else words.where(words.ids != empty_id)


def split_tokens(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers and symbols: ``(5.5km)`` -> ``(``, ``5.5``, ``km``, ``)``."""
    words = split_words(texts)
    needs_split = pc.invert(pc.ascii_is_alpha(words.vocabulary))
    padded = pc.replace_substring_regex(
        words.vocabulary.filter(needs_split), _STANDALONE_TOKEN_PATTERN, r" \0 "
    )
    subtokens = split_words(pc.replace_with_mask(words.vocabulary, needs_split, padded))
    n_subtokens = subtokens.lengths[words.ids]
    ids = subtokens.ids[concat_ranges(subtokens.offsets[words.ids], n_subtokens)]
    return Tokens(
        subtokens.vocabulary, ids, lengths_to_offsets(n_subtokens)[words.offsets]
    )
