"""Sharded word and n-gram counting and lookup for the target and background language models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels import arrays, varints
from airledger.llm.kernels.text import split_batches, split_tokens, hash_strings

# Reserved token IDs. Vocabulary IDs start at FIRST_WORD.
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)

MODELS = ("target", "background")


def encode(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each block of documents as one row with its vocabulary and tokens.

    ``words`` holds the sorted word hashes and ``tokens`` holds 1-based indices into them, with a
    boundary token after each document. Tokens are split into byte planes before compression.
    """
    for chunk in split_batches(batches, block_bytes):
        tokens = split_tokens(chunk["text"])
        is_used = np.bincount(tokens.ids, minlength=len(tokens.vocabulary)) > 0
        hashes = hash_strings(tokens.vocabulary)
        word_hashes = np.sort(hashes[is_used])
        local_ids = (word_hashes.searchsorted(hashes) + 1).astype(np.uint32)[tokens.ids]
        planes = (
            np.insert(local_ids, tokens.offsets[1:], BOUNDARY)
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        yield pa.record_batch(
            {
                "doc_ids": arrays.to_list_array(chunk["doc_id"], [len(chunk)]),
                "in_target": arrays.to_list_array(chunk["in_target"], [len(chunk)]),
                "lengths": arrays.to_list_array(tokens.lengths + 1, [len(chunk)]),
                "tokens": [pa.compress(planes.tobytes(), "zstd", asbytes=True)],
                "n_words": [len(word_hashes)],
                "words": varints.pack_ascending(
                    word_hashes, np.array([len(word_hashes)])
                ),
            }
        )


class _Block:
    """A block of documents decoded from one output row of `encode`."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.name = row["block"][0]
        self.lengths = arrays.flatten(row["lengths"])
        self.docs = arrays.parent_indices(self.lengths)
        self.depths = arrays.concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self.in_target = arrays.flatten(row["in_target"])[self.docs]
        planes = pa.decompress(row["tokens"][0].as_py(), 4 * len(self.docs), "zstd")
        planes = np.frombuffer(planes, np.uint8).reshape(4, -1)
        self.tokens = planes.T.copy().view(np.uint32).ravel().astype(np.int64)

    def spelled_out(self, word_values: pa.ChunkedArray, boundary: int) -> np.ndarray:
        """Expand the per-word values from the shard replies to one value per token."""
        return np.insert(varints.unpack(word_values)[0].view(np.int64), 0, boundary)[
            self.tokens
        ]

    def counts(self, ids: np.ndarray, size: int) -> list[np.ndarray]:
        """Count each ID below ``size`` for each model. ``ids`` is aligned with the tokens."""
        ids_by_model = ids[..., self.in_target], ids
        return [
            np.bincount(model_ids.ravel(), minlength=size) for model_ids in ids_by_model
        ]

    def own_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the within-document count of the ID at each token position."""
        group_ids, _ = pd.factorize(ids * len(self.lengths) + self.docs)
        return np.bincount(group_ids)[group_ids]

    def requests(
        self, keys: np.ndarray, shards: np.ndarray, counts: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        """Build one row of keys and counts per shard. Inputs must be sorted by shard and key."""
        run_starts, sizes = arrays.find_runs(shards)
        return pa.record_batch(
            {
                "block": pa.repeat(self.name, len(run_starts)),
                "shard": shards[run_starts].astype(np.int32),
                "keys": varints.pack_ascending(keys, sizes),
                **{
                    model: varints.pack(values, sizes)
                    for model, values in zip(MODELS, counts)
                },
            }
        )


def word_requests(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's word counts, range-partitioned by hash so replies preserve word order."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block, (word_hashes, _) = _Block(row), varints.unpack_ascending(row["words"])
        counts = (
            values[1:] for values in block.counts(block.tokens, len(word_hashes) + 1)
        )
        yield block.requests(word_hashes, (word_hashes >> 32) * n_shards >> 32, counts)


class _Shard:
    """One shard's requests, aggregated into per-model ``totals`` in sorted key order."""

    def __init__(self, requests: pa.Table) -> None:
        self._routes = {name: requests[name] for name in ("block", "shard")}
        keys, self._sizes = varints.unpack_ascending(requests["keys"])
        _, self._numbers = np.unique(keys, return_inverse=True)
        self.totals = {
            model: np.bincount(
                self._numbers, varints.unpack(requests[model])[0]
            ).astype(np.int64)
            for model in MODELS
        }

    def replies(self, by_key: Mapping[str, np.ndarray], **shard_stats: int) -> pa.Table:
        """Build one reply per request with the values for its keys and shard-level statistics."""
        packed = {
            name: varints.pack(n[self._numbers], self._sizes)
            for name, n in by_key.items()
        }
        stat_columns = {
            name: np.full(len(self._sizes), n) for name, n in shard_stats.items()
        }
        return pa.table({**self._routes, **packed, **stat_columns})


def reply_words(requests: pa.Table, n_shards: int, min_count: int) -> pa.Table:
    """Return word totals and IDs, plus the shard's vocabulary size and out-of-vocabulary counts.

    IDs are interleaved across shards, so each shard assigns its own, in descending frequency order.
    """
    shard = _Shard(requests)
    target_counts = shard.totals["target"]
    known = np.argsort(-target_counts, kind="stable")[
        : np.count_nonzero(target_counts >= min_count)
    ]
    ids = np.full(len(target_counts), UNKNOWN)
    ids[known] = (
        FIRST_WORD + requests["shard"][0].as_py() + n_shards * np.arange(len(known))
    )
    oov_counts = {
        f"{model}_unknown": n[ids == UNKNOWN].sum() for model, n in shard.totals.items()
    }
    return shard.replies({**shard.totals, "ids": ids}, n_known=len(known), **oov_counts)


def reply_grams(requests: pa.Table) -> pa.Table:
    """Replace each block's n-gram counts with the corpus-wide totals."""
    shard = _Shard(requests)
    return shard.replies(shard.totals)


@dataclass(frozen=True)
class CorpusTotals:
    """Totals for a model's training corpus. ``n_tokens`` includes one boundary per document."""

    n_documents: int
    n_tokens: int
    n_unknown: int


@dataclass(frozen=True)
class ModelPair:
    """Settings and corpus totals of the target and background models, shared with every task.

    There are ``n_types`` token IDs, all below ``id_limit``. N-gram counts are partitioned across
    ``n_shards`` shards and looked up there.
    """

    totals: Mapping[str, CorpusTotals]
    n_types: int
    id_limit: int
    order: int
    smoothing: float
    n_shards: int

    def _grams(
        self, block: _Block, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys sorted by shard, their shards, and the inverse indices.

        The indices have one row per n-gram order and one column per token position. A key is the
        n-gram's bit-packed token IDs, or a hash of them if they do not fit in 64 bits.
        """
        bits = self.id_limit.bit_length()
        codes = (ids + 1).view(np.uint64)
        key, keys = codes, []
        for lag in range(1, self.order):
            lagged = np.where(block.depths >= lag, np.roll(codes, lag), BOUNDARY + 1)
            fits = bits * (lag + 1) <= 64
            keys.append(
                key := (
                    key | lagged << bits * lag if fits else arrays.mix64(key) + lagged
                )
            )
        ngrams, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        shards = (arrays.mix64(ngrams) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        sort_order = np.argsort(shards, kind="stable")
        ranks = np.empty_like(sort_order)
        ranks[sort_order] = np.arange(len(sort_order))
        return (
            ngrams[sort_order],
            shards[sort_order],
            ranks[inverse].reshape(len(keys), -1),
        )

    def requests(self, row: pa.Table, word_replies: pa.Table) -> pa.Table:
        """Build a block's per-shard n-gram count requests from its word replies."""
        block = _Block(row)
        ids = block.spelled_out(word_replies.sort_by("shard")["ids"], BOUNDARY)
        ngrams, shards, ngram_indices = self._grams(block, ids)
        return pa.table(
            block.requests(ngrams, shards, block.counts(ngram_indices, len(ngrams)))
        )

    def losses(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        """Compute each document's leave-one-out cross-entropy in bits per token under both models.

        Replies with non-null ``ids`` hold the block's word counts; the rest hold n-gram counts.
        """
        block = _Block(row)
        replies = replies.sort_by("shard")
        has_ids = pc.field("ids").is_valid()
        word_replies = replies.filter(has_ids)
        ngram_replies = replies.filter(~has_ids)
        ids = block.spelled_out(word_replies["ids"], BOUNDARY)
        _, _, ngram_indices = self._grams(block, ids)
        doc_counts = [block.own_counts(values) for values in (ids, *ngram_indices)]
        result = {"doc_id": row["doc_ids"][0].values, "n_tokens": block.lengths - 1}
        for model, in_corpus in zip(MODELS, (block.in_target, 1)):
            totals = self.totals[model]
            target_size = self.totals["target"].n_tokens
            # Scale priors by corpus size so both models are smoothed as if target-sized.
            scale = totals.n_tokens / target_size if target_size else 1
            counts = block.spelled_out(word_replies[model], totals.n_documents)
            counts = (
                np.where(ids == UNKNOWN, totals.n_unknown, counts)
                - in_corpus * doc_counts[0]
            )
            n_other_tokens = totals.n_tokens - in_corpus * block.lengths[block.docs]
            probs = (counts + scale) / (n_other_tokens + scale * self.n_types)
            ngram_totals = varints.unpack(ngram_replies[model])[0].view(np.int64)
            for indices, n_in_doc in zip(ngram_indices, doc_counts[1:]):
                context_counts = np.where(
                    block.depths > 0, np.roll(counts, 1), totals.n_documents - in_corpus
                )
                counts = ngram_totals[indices] - in_corpus * n_in_doc
                prior = scale * self.smoothing
                probs = (counts + prior * probs) / (context_counts + prior)
            result[f"{model}_loss"] = (
                np.bincount(block.docs, -np.log2(probs)) / block.lengths
            )
        return pa.table(result)
