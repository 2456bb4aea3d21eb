"""Extract compact text content feature vectors for a linear classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import holds, split_batches, split_tokens, hash_strings

_TOKEN_CLASSES = ("utf8_is_alpha", "utf8_is_upper", "utf8_is_title", "utf8_is_numeric")
_SHORT_WORD, _LONG_WORD = 3, 12


def _extract_features(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Compute token class ratios, repetition metrics and a hashed bag of words, all in [0, 1]."""
    tokens = split_tokens(texts)
    text_ids = tokens.texts
    n_texts = len(texts)
    n_tokens = np.maximum(tokens.lengths, 1)
    class_masks = [
        holds(pc.call_function(name, [tokens.vocabulary])) for name in _TOKEN_CLASSES
    ]
    n_letters = pc.utf8_length(tokens.vocabulary).to_numpy() * class_masks[0]
    class_masks += [
        class_masks[0] & (n_letters <= _SHORT_WORD),
        n_letters >= _LONG_WORD,
    ]

    keys, counts = np.unique(text_ids << 32 | tokens.ids, return_counts=True)
    rows, token_ids = keys >> 32, keys & 0xFFFFFFFF
    term_freqs = counts / n_tokens[rows]
    features = [
        np.bincount(rows, term_freqs * mask[token_ids], n_texts) for mask in class_masks
    ]
    features.append(
        np.sqrt(np.bincount(rows, term_freqs * (counts - 1) / n_tokens[rows], n_texts))
    )
    features.append(np.log1p(np.bincount(rows, minlength=n_texts)) / np.log1p(n_tokens))
    is_adjacent_repeat = (tokens.ids[1:] == tokens.ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    features.append(
        np.bincount(text_ids[1:][is_adjacent_repeat], minlength=n_texts) / n_tokens
    )

    buckets = (hash_strings(pc.utf8_lower(tokens.vocabulary)) % n_buckets).astype(
        np.int64
    )
    hashed_tf = np.bincount(
        rows * n_buckets + buckets[token_ids], term_freqs, n_texts * n_buckets
    )
    return np.column_stack([*features, np.sqrt(hashed_tf).reshape(n_texts, n_buckets)])


def describe(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with a ``content`` feature vector, rounded to improve compression."""
    for batch in split_batches(batches, max_rows=2000):
        features = (
            _extract_features(batch["text"], n_buckets).round(3).astype(np.float32)
        )
        vectors = arrays.to_list_array(
            features.ravel(), np.full(len(batch), features.shape[1])
        )
        yield batch.drop_columns("text").append_column("content", vectors)
