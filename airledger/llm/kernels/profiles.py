"""TF-IDF vectors of character n-grams, and their centroids."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import split_batches

_FEATURE_BITS = 15
N_FEATURES = 1 << _FEATURE_BITS

_MAX_GRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A piece's vectors are held densely, so its rows bound the memory.
_BATCH_LIMITS = {"max_bytes": 1 << 18, "max_rows": 256}

_MIN_TEXTS_PER_CENTROID = 20
_CLUSTERING_STEPS = 15


@dataclass(frozen=True)
class _NgramCounts:
    """How often each hashed n-gram occurs in each of some texts, as a sparse matrix."""

    texts: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    n_letters: np.ndarray

    def weights(self, idf: np.ndarray) -> np.ndarray:
        return (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]


def _build_letter_table() -> np.ndarray:
    """Maps each letter to itself, and any other character to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, np.uint32(ord(" ")))


def _count_ngrams(texts: pa.Array, letters: np.ndarray) -> _NgramCounts:
    """The lower-case 1- to 3-grams within words, including the space on either side of a word."""
    strings = [f" {text}  " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(string) for string in strings])
    codes = letters.take(np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32))
    is_letter = codes != ord(" ")
    rows = np.repeat(np.arange(len(strings), dtype=np.uint32) << _FEATURE_BITS, lengths)
    in_word = (is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1])
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for last in range(_MAX_GRAM):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + codes[last:]) * _HASH_MULTIPLIER
        keys.append(
            (rows[: len(hashes)] | hashes >> (32 - _FEATURE_BITS))[in_word[last]]
        )
    keys = np.sort(np.concatenate(keys))
    first, counts = arrays.find_runs(keys)
    keys = keys[first].astype(np.intp)
    n_letters = np.add.reduceat(
        is_letter, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )
    return _NgramCounts(
        keys >> _FEATURE_BITS, keys & (N_FEATURES - 1), counts, n_letters
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _build_unit_vectors(
    n_texts: int, texts: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The texts' unit vectors over only the features that occur, and a mask of those features."""
    used = np.zeros(N_FEATURES, bool)
    used[features] = True
    matrix = np.zeros((n_texts, used.sum()), np.float32)
    matrix[texts, (np.cumsum(used) - 1)[features]] = weights
    return _normalize_rows(matrix), used


def document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each feature. One more feature stands for having any letter."""
    letters = _build_letter_table()
    counts = np.zeros(N_FEATURES + 1, np.int64)
    for piece in split_batches(batches, **_BATCH_LIMITS):
        grams = _count_ngrams(piece["text"], letters)
        counts[:-1] += np.bincount(grams.features, minlength=N_FEATURES)
        counts[-1] += np.count_nonzero(grams.n_letters)
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
    )


def vectorise(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """The rows with the sparse TF-IDF vector, whose size is bounded, in place of the text."""
    letters = _build_letter_table()
    for piece in split_batches(batches, **_BATCH_LIMITS):
        grams = _count_ngrams(piece["text"], letters)
        sizes = np.bincount(grams.texts, minlength=len(piece))
        yield (
            piece.drop_columns("text")
            .append_column(
                "features", arrays.to_list_array(grams.features.astype(np.int32), sizes)
            )
            .append_column("weights", arrays.to_list_array(grams.weights(idf), sizes))
        )


def cluster(sample: pa.Table, n_centroids: int) -> pa.Table:
    """The centroids of one language's vectors, by spherical k-means."""
    sample = sample.sort_by("draw")
    texts = arrays.parent_indices(arrays.list_lengths(sample["features"]))
    vectors, used = _build_unit_vectors(
        len(sample),
        texts,
        arrays.flatten(sample["features"]),
        arrays.flatten(sample["weights"]),
    )
    centres = vectors[
        : np.clip(len(vectors) // _MIN_TEXTS_PER_CENTROID, 1, n_centroids)
    ]
    for _ in range(_CLUSTERING_STEPS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _normalize_rows(
            (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        )
    centroids = np.zeros((len(centres), N_FEATURES), np.float32)
    centroids[:, used] = centres
    return pa.table(
        {"lang": sample["lang"][: len(centres)], "centroid": list(centroids)}
    )


def find_nearest_centroids(
    columns: Iterable[pa.Array], idf: np.ndarray, centroids: np.ndarray
) -> Iterator[pa.Array]:
    """For each text: the nearest ``centroid``, the cosine with it and the number of letters."""
    letters = _build_letter_table()

    def judge(texts: pa.Array) -> pa.StructArray:
        grams = _count_ngrams(texts, letters)
        vectors, used = _build_unit_vectors(
            len(texts), grams.texts, grams.features, grams.weights(idf)
        )
        cosines = vectors @ centroids[:, used].T
        found = [
            cosines.argmax(axis=1),
            cosines.max(axis=1).astype(float),
            grams.n_letters,
        ]
        return pa.StructArray.from_arrays(found, ["centroid", "cosine", "n_letters"])

    for column in columns:
        parts = split_batches([pa.record_batch({"text": column})], **_BATCH_LIMITS)
        yield pa.concat_arrays([judge(part["text"]) for part in parts])
