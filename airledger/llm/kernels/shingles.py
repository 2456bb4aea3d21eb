"""MinHash signatures and exact pairwise overlap of word shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import Tokens, split_batches, split_words

# A signature keeps four bits of each minimum (Li and König, "b-Bit Minwise Hashing", 2010).
MINIMA_PER_WORD = 16

# At this bitmap size, collisions hide less than 10% of the difference between two similar sets.
_PARITY_BITS_PER_SHINGLE = 3


def _compute_shingle_spans(
    words: Tokens, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle starts, lengths and per-text counts. A short non-empty text is one shingle."""
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    lengths = np.repeat(np.minimum(words.lengths, size), counts)
    return arrays.concat_ranges(words.offsets[:-1], counts), lengths, counts


def _deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values and distinct count. Sorts ``values`` in place."""
    for text_values in np.split(values, np.cumsum(counts)[:-1]):
        text_values.sort()
    text_indices = arrays.parent_indices(counts)
    run_starts, _ = arrays.find_runs(text_indices, values)
    return values[run_starts], np.bincount(
        text_indices[run_starts], minlength=len(counts)
    )


def _build_hashed_shingle_sets(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    starts, lengths, counts = _compute_shingle_spans(words, size)
    return _deduplicate_per_text(
        arrays.hash_spans(words.hashes(), starts, lengths), counts
    )


def _build_exact_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's shingle set as collision-free, dictionary-encoded IDs."""
    words = split_words(pc.ascii_lower(texts))
    starts, lengths, counts = _compute_shingle_spans(words, size)
    offsets = np.arange(size)
    shingles = words.ids.take(starts[:, None] + offsets, mode="clip")
    shingles[offsets >= lengths[:, None]] = -1
    binary_type = pa.binary(size * shingles.itemsize)
    shingles = pa.Array.from_buffers(
        binary_type, len(shingles), [None, pa.py_buffer(shingles.ravel())]
    )
    ids, counts = _deduplicate_per_text(
        shingles.dictionary_encode().indices.to_numpy().copy(), counts
    )
    return np.split(ids, np.cumsum(counts)[:-1])


def _compute_minhashes(
    shingles: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute each set's MinHash values using the multiply-add-shift universal hash family."""
    keys = shingles >> 32
    starts = arrays.lengths_to_offsets(counts)[:-1]
    multipliers, increments = arrays.mix64(np.arange(1, 2 * n_hashes + 1)).reshape(
        2, -1
    )
    minhashes = np.empty((len(counts), n_hashes), np.uint64)
    hashed = np.empty_like(keys)
    for column, (multiplier, increment) in enumerate(zip(multipliers, increments)):
        np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
        minhashes[:, column] = np.minimum.reduceat(hashed, starts)
    return arrays.mix64(minhashes)


def sign(
    batches: Iterable[pa.RecordBatch], size: int, n_bands: int, band_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle set size, MinHash ``signature`` and LSH ``buckets``."""
    n_words = n_bands * band_rows // MINIMA_PER_WORD
    shifts = 4 * np.arange(MINIMA_PER_WORD, dtype=np.uint64)
    for chunk in split_batches(batches, 1 << 18):
        shingles, counts = _build_hashed_shingle_sets(chunk["text"], size)
        has_shingles = counts > 0
        minhashes = _compute_minhashes(
            shingles, counts[has_shingles], n_bands * band_rows
        )
        buckets = minhashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
        signatures = (
            ((minhashes & 15).reshape(-1, MINIMA_PER_WORD) << shifts)
            .sum(axis=1)
            .view(np.int64)
        )
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(counts))
            .append_column(
                "signature", arrays.to_list_array(signatures, has_shingles * n_words)
            )
            .append_column(
                "buckets", arrays.to_list_array(buckets, has_shingles * n_bands)
            )
        )


def add_parities(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Add ``parities``, a power-of-two-sized bitmap in which each shingle flips one bit."""
    for chunk in split_batches(batches):
        shingles, counts = _build_hashed_shingle_sets(chunk["text"], size)
        min_words = np.maximum(counts * _PARITY_BITS_PER_SHINGLE / 64, 1)
        n_words = 1 << np.ceil(np.log2(min_words)).astype(np.int64)
        text_indices = arrays.parent_indices(counts)
        offsets = arrays.lengths_to_offsets(n_words)
        bits = shingles.view(np.int64) & (64 * n_words[text_indices] - 1)
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(
            bitmaps, offsets[text_indices] + (bits >> 6), 1 << (bits & 63)
        )
        yield chunk.append_column("parities", arrays.to_list_array(bitmaps, n_words))


def holders(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency and the first node containing it, per chunk."""
    for chunk in split_batches(batches):
        shingles, counts = _build_hashed_shingle_sets(chunk["text"], size)
        shingles, first_indices, n_texts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        nodes = chunk["node"].take(arrays.parent_indices(counts)[first_indices])
        yield pa.record_batch(
            {"shingle": shingles.view(np.int64), "n": n_texts, "node": nodes}
        )


def overlaps(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Compute the exact intersection and union sizes of each pair's shingle sets."""
    text_columns = ("text", "other_text")
    for chunk in split_batches(batches, columns=text_columns):
        texts = pa.concat_arrays(
            [chunk[column] for column in text_columns]
        ).dictionary_encode()
        sets = _build_exact_shingle_sets(texts.dictionary, size)
        pairs = texts.indices.to_numpy().reshape(2, -1).T
        intersection_sizes = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs
        ]
        union_sizes = (
            np.array([len(ids) for ids in sets])[pairs].sum(axis=1) - intersection_sizes
        )
        yield (
            chunk.drop_columns(list(text_columns))
            .append_column("n_common", pa.array(intersection_sizes))
            .append_column("n_either", pa.array(union_sizes))
        )
