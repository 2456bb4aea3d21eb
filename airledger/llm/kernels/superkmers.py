"""Super-k-mers: runs of consecutive word windows that share a minimiser."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.kernels import arrays
from airledger.llm.kernels.text import Tokens, split_batches, split_words

# Periodic text never changes its minimiser, so long runs are split into segments, most of which
# are then deduplicated.
_MAX_WINDOWS = 256

# Maximum number of strings packed per output batch.
_STRINGS_PER_BATCH = 20_000


@dataclass(frozen=True)
class _SuperKmers:
    """Super-k-mers as parallel arrays. ``n_places`` counts distinct minimiser positions per run."""

    starts: np.ndarray
    n_windows: np.ndarray
    minimisers: np.ndarray
    n_places: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_super_kmers(words: Tokens, hashes: np.ndarray, window: int) -> _SuperKmers:
    """Group consecutive windows by minimiser: the lowest-hash n-gram a third of the window long."""
    ngram_size = max(window // 3, 1)
    positions = np.arange(max(len(hashes) - ngram_size + 1, 0))
    ngrams = arrays.hash_spans(hashes, positions, ngram_size)
    sort_keys = (ngrams >> 32 << 32) | positions.view(np.uint64)
    window_starts = words.window_starts(window)
    argmins = _sliding_minimum(sort_keys, window - ngram_size + 1)[
        window_starts
    ].astype(np.uint32)
    text_indices = words.texts[window_starts]
    run_starts, n_windows = arrays.find_runs(text_indices, ngrams[argmins])
    segment_ids = (
        np.arange(len(window_starts)) - np.repeat(run_starts, n_windows)
    ) // _MAX_WINDOWS
    run_starts, n_windows = arrays.find_runs(text_indices, ngrams[argmins], segment_ids)
    n_changes = arrays.lengths_to_offsets(argmins[1:] != argmins[:-1])
    n_positions = n_changes[run_starts + n_windows - 1] - n_changes[run_starts] + 1
    return _SuperKmers(
        window_starts[run_starts],
        n_windows,
        ngrams[argmins[run_starts]].view(np.int64),
        n_positions,
    )


def _window_start_mask(words: Tokens, runs: pa.ListArray) -> np.ndarray:
    """Return a mask of the word positions that start a window in the given per-text runs."""
    starts, n_windows = (field.to_numpy() for field in runs.flatten().flatten())
    starts = starts + np.repeat(words.offsets[:-1], arrays.list_lengths(runs))
    return arrays.coverage_mask(len(words.ids), starts, n_windows)


def outline(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Yield the minimiser and location of each super-k-mer, without its text."""
    for chunk in split_batches(batches):
        words = split_words(chunk["text"])
        runs = _find_super_kmers(words, words.hashes(), window)
        text_indices, starts = words.locate(runs.starts)
        yield pa.record_batch(
            {
                "minimiser": runs.minimisers,
                "n_places": runs.n_places,
                "row": chunk["row"].take(text_indices),
                "start": starts,
                "n_windows": runs.n_windows.astype(np.int32),
            }
        )


def pack(
    batches: Iterable[pa.RecordBatch], window: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each super-k-mer not already marked ``unique`` as a string with its bucket key.

    To avoid skew, runs with a ``hot`` minimiser are split into single windows, each bucketed by its
    own hash. ``hot`` must be sorted. Strings are deduplicated within each output batch, keeping
    the location of the first occurrence.
    """
    for chunk in split_batches(batches):
        words = split_words(chunk["text"])
        hashes = words.hashes()
        runs = _find_super_kmers(words, hashes, window)
        is_candidate = ~_window_start_mask(words, chunk["unique"])[runs.starts]
        is_hot = hot.searchsorted(runs.minimisers, "right") > hot.searchsorted(
            runs.minimisers
        )
        is_intact = is_candidate & ~is_hot
        is_split = is_candidate & is_hot
        hot_starts = arrays.concat_ranges(
            runs.starts[is_split], runs.n_windows[is_split]
        )
        hot_buckets = arrays.hash_spans(hashes, hot_starts, window).view(np.int64)
        buckets = np.concatenate([runs.minimisers[is_intact], hot_buckets])
        starts = np.concatenate([runs.starts[is_intact], hot_starts])
        n_words = (
            np.concatenate([runs.n_windows[is_intact], np.ones_like(hot_starts)])
            + window
            - 1
        )
        for batch_start in range(0, len(starts), _STRINGS_PER_BATCH):
            rows = slice(batch_start, batch_start + _STRINGS_PER_BATCH)
            strings = words.joined(
                arrays.concat_ranges(starts[rows], n_words[rows]), n_words[rows]
            )
            strings = strings.dictionary_encode()
            _, first_indices, counts = np.unique(
                strings.indices, return_index=True, return_counts=True
            )
            text_indices, offsets = words.locate(starts[rows][first_indices])
            yield pa.record_batch(
                {
                    "bucket": buckets[rows][first_indices],
                    "text": strings.dictionary,
                    "copies": counts,
                    "row": chunk["row"].take(text_indices),
                    "start": offsets,
                }
            )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by bucket."""
    pending = []
    for chunk in split_batches(batches):
        buckets = chunk["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*pending, chunk.slice(0, last_bucket_start)])
            pending = []
        pending.append(chunk.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def unique_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of windows that occur exactly once by sorting each bucket's windows by word IDs."""
    for chunk in _rebatch_by_bucket(batches):
        words = split_words(chunk["text"])
        window_starts = words.window_starts(window)
        text_indices, offsets = words.locate(window_starts)
        windows = sliding_window_view(words.ids, window)[window_starts]
        _, ranks = np.unique(
            windows.view(f"V{windows[0].nbytes}").ravel(), return_inverse=True
        )
        is_unique = (
            np.bincount(ranks, chunk["copies"].to_numpy()[text_indices])[ranks] == 1
        )
        text_indices = text_indices[is_unique]
        offsets = offsets[is_unique]
        run_starts, n_windows = arrays.find_runs(
            text_indices, offsets - np.arange(len(offsets))
        )
        yield pa.record_batch(
            {
                "row": chunk["row"].take(text_indices[run_starts]),
                "start": chunk["start"].to_numpy()[text_indices[run_starts]]
                + offsets[run_starts],
                "n_windows": n_windows.astype(np.int32),
            }
        )


def remove(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Remove every word covered by a window that is not marked ``unique``."""
    for chunk in split_batches(batches):
        words = split_words(chunk["text"])
        text_indices = words.texts
        window_starts = words.window_starts(window)
        duplicate_starts = window_starts[
            ~_window_start_mask(words, chunk["unique"])[window_starts]
        ]
        is_removed = arrays.coverage_mask(len(text_indices), duplicate_starts, window)
        removed = np.flatnonzero(is_removed)
        n_removed = np.bincount(text_indices[removed], minlength=len(chunk))
        run_starts, lengths = arrays.find_runs(
            text_indices[removed], removed - np.arange(len(removed))
        )
        span_rows, starts = words.locate(removed[run_starts])
        spans = pa.StructArray.from_arrays(
            [starts, lengths.astype(np.int32)], ["start", "length"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["row"].field("doc_id"),
                "n_words": words.lengths,
                "n_removed": n_removed,
                "removed": arrays.to_list_array(
                    spans, np.bincount(span_rows, minlength=len(chunk))
                ),
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.lengths - n_removed
                ),
            }
        )
