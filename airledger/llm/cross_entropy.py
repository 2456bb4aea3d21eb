"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same vocabulary, order and smoothing are built, one on the target
documents and one on the whole corpus. The models and vocabulary stay distributed and are never
pruned. Each block of documents sends its distinct words to their shards, which aggregate the counts
and return the totals and a word id. N-grams of those ids are then aggregated the same way. Each
word or n-gram is sent once per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from airledger.distributed.frames import materialize_as_parquet, union_all
from airledger.llm.corpus import join_lookup, texts
from airledger.llm.kernels import ngrams

_BLOCK_BYTES = 1 << 22
_GRAMS_PER_SHARD = 2_000_000

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, "
    "tokens binary, n_words bigint, words binary"
)
_REQUEST_SCHEMA = (
    "block bigint, shard int, keys binary, target binary, background binary"
)
_REPLY_SCHEMA = "block bigint, shard int, target binary, background binary"
_SHARD_STAT_COLUMNS = ("n_known", "target_unknown", "background_unknown")
_LOSS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def _encode_blocks(docs: DataFrame, target: DataFrame) -> DataFrame:
    target = target.select(col("doc_id").cast("long"), lit(True).alias("in_target"))
    docs = join_lookup(
        texts(docs), materialize_as_parquet(target.distinct()), ["doc_id"], "left"
    )
    encode = partial(ngrams.encode, block_bytes=_BLOCK_BYTES)
    blocks = docs.fillna({"in_target": False}).mapInArrow(encode, _BLOCK_SCHEMA)
    return materialize_as_parquet(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def _sums(df: DataFrame, *extra_exprs: str, **exprs_by_alias: str) -> Row:
    sum_exprs = (
        f"nvl(sum({expr}), 0) AS {alias}" for alias, expr in exprs_by_alias.items()
    )
    return df.selectExpr(*sum_exprs, *extra_exprs).first()


def _sizes(blocks: DataFrame) -> Row:
    array_sum_template = "aggregate({}, 0L, (total, n) -> total + n)"
    return _sums(
        blocks,
        n_words="n_words",
        target_documents="size(array_remove(in_target, false))",
        target_tokens=array_sum_template.format(
            "filter(lengths, (n, at) -> in_target[at])"
        ),
        background_documents="size(lengths)",
        background_tokens=array_sum_template.format("lengths"),
    )


def _n_shards(n_keys: int) -> int:
    return max(math.ceil(n_keys / _GRAMS_PER_SHARD), 1)


def _process_shard_requests(
    requests: DataFrame,
    n_shards: int,
    handler: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    shards = requests.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(lambda table: handler(table), schema)


def _lookup_vocabulary(blocks: DataFrame, n_shards: int, min_count: int) -> DataFrame:
    """Look up the ids and total counts of each block's words in the vocabulary shards."""
    requests = blocks.mapInArrow(
        partial(ngrams.word_requests, n_shards=n_shards), _REQUEST_SCHEMA
    )
    handler = partial(ngrams.reply_words, n_shards=n_shards, min_count=min_count)
    stats_schema = ", ".join(f"{name} bigint" for name in _SHARD_STAT_COLUMNS)
    return materialize_as_parquet(
        _process_shard_requests(
            requests, n_shards, handler, f"{_REPLY_SCHEMA}, ids binary, {stats_schema}"
        )
    )


def _build_model_pair(
    corpus_stats: Row, vocabulary: DataFrame, order: int, smoothing: float
) -> ngrams.ModelPair:
    shard_stats = vocabulary.select("shard", *_SHARD_STAT_COLUMNS).distinct()
    vocab_stats = _sums(
        shard_stats,
        "nvl(max(n_known), 0) AS most",
        **{c: c for c in _SHARD_STAT_COLUMNS},
    )
    totals = {
        name: ngrams.CorpusTotals(
            corpus_stats[f"{name}_documents"],
            corpus_stats[f"{name}_tokens"],
            vocab_stats[f"{name}_unknown"],
        )
        for name in ngrams.MODELS
    }
    return ngrams.ModelPair(
        totals,
        n_types=ngrams.FIRST_WORD + vocab_stats.n_known,
        id_limit=ngrams.FIRST_WORD + vocab_stats.most * _n_shards(corpus_stats.n_words),
        order=order,
        smoothing=smoothing,
        n_shards=_n_shards((order - 1) * corpus_stats.background_tokens),
    )


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    smoothing: float = 500.0,
    min_count: int = 2,
) -> DataFrame:
    """Score each document by its target cross-entropy minus its background cross-entropy.

    ``target`` lists the ``doc_id`` of each in-domain document. The vocabulary contains tokens that
    occur at least ``min_count`` times in the target; all others map to a single unknown token.
    Each order is smoothed towards the next lower one by a Dirichlet prior of weight ``smoothing``.
    Scoring is leave-one-out: a document's own counts are excluded, so being in the target gives it
    no advantage. Duplicate rows count as separate documents.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``target_loss`` and
    ``background_loss`` in bits per token, and their difference as ``score``; lower is closer to the
    target. The end-of-text token is also predicted, so null and empty texts have finite scores.
    If there are no target documents, the target model is uniform.
    """
    if order < 2 or min_count < 1:
        raise ValueError("The order must be at least 2, and min_count at least 1")
    blocks = _encode_blocks(docs, target)
    corpus_stats = _sizes(blocks)
    vocabulary = _lookup_vocabulary(blocks, _n_shards(corpus_stats.n_words), min_count)
    models = _build_model_pair(corpus_stats, vocabulary, order, smoothing)

    def apply_per_block(
        replies: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        grouped_blocks, grouped_replies = (
            df.repartition(models.n_shards, "block").groupBy("block")
            for df in (blocks.drop("words"), replies)
        )
        return grouped_blocks.cogroup(grouped_replies).applyInArrow(
            lambda block, rows: func(block, rows), schema
        )

    word_replies = vocabulary.drop(*_SHARD_STAT_COLUMNS)
    requests = apply_per_block(
        word_replies.drop(*ngrams.MODELS), models.requests, _REQUEST_SCHEMA
    )
    ngram_replies = _process_shard_requests(
        requests, models.n_shards, ngrams.reply_grams, _REPLY_SCHEMA
    )
    losses = apply_per_block(
        union_all([word_replies, ngram_replies]), models.losses, _LOSS_SCHEMA
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))
