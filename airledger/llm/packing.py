"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan
is built from a histogram of chunk lengths, so its size depends on the sequence length rather than
the corpus size. Each chunk is assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from airledger.distributed.frames import materialize_as_parquet
from airledger.distributed.ordering import preceding_rows_window
from airledger.llm.corpus import texts
from airledger.llm.kernels import encoding
from airledger.session import limit_arrow_batch_size

SEQUENCE_LENGTH = 2048

# The layout of a sequence as (chunk length, chunk count) pairs, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    ``tokenizer_file`` is a ``tokenizers`` library definition and is read only on the driver.
    Null or empty texts produce only the end id. Duplicate rows are each encoded separately.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, and ``ids`` encoded as little-endian unsigned 32-bit integers.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return texts(docs).mapInArrow(
        partial(
            encoding.cut,
            definition=tokenizer_json,
            end_id=end_id,
            max_length=max_length,
        ),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> Counter[PackingPattern]:
    """Return the number of sequences per packing pattern for a histogram of chunk lengths.

    Chunks are assigned longest first to the currently shortest sequences. Those that fit in no
    existing sequence start new ones, each holding as many chunks of that length as possible.
    """
    pattern_heap: list[tuple[int, PackingPattern, int]] = []

    def push_pattern(pattern: PackingPattern, n_sequences: int) -> None:
        if pattern and n_sequences:
            heapq.heappush(
                pattern_heap, (sum(map(math.prod, pattern)), pattern, n_sequences)
            )

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while (
            n_remaining and pattern_heap and pattern_heap[0][0] + length <= max_length
        ):
            _, pattern, n_sequences = heapq.heappop(pattern_heap)
            n_extended = min(n_remaining, n_sequences)
            push_pattern(
                tuple((Counter(dict(pattern)) + Counter([length])).items()), n_extended
            )
            push_pattern(pattern, n_sequences - n_extended)
            n_remaining -= n_extended
        n_full, remainder = divmod(n_remaining, max_length // length)
        push_pattern(((length, max_length // length),), n_full)
        push_pattern(((length, remainder),), min(remainder, 1))

    patterns = Counter()
    for _, pattern, n_sequences in pattern_heap:
        patterns[pattern] += n_sequences
    return patterns


def _iter_slots(patterns: Mapping[PackingPattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and sequence positions for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, per_sequence in pattern:
            end_rank = next_rank[length] + n_sequences * per_sequence
            yield length, next_rank[length], end_rank, sequence_id, per_sequence, offset
            next_rank[length] = end_rank
            offset += length * per_sequence
        sequence_id += n_sequences


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each chunk's zero-based ``rank`` among chunks of the same length.

    The n chunks of each length are hashed into sqrt(n) blocks, which limits each window partition
    to about sqrt(n) rows.
    """
    n_blocks = [
        math.isqrt(histogram.get(n, 1)) for n in range(max(histogram, default=0) + 1)
    ]
    block = expr(
        f"pmod(xxhash64(piece), array({', '.join(map(str, n_blocks))})[length])"
    )
    chunks = chunks.withColumn("block", block)
    rank_offset = coalesce(
        F.sum("count").over(preceding_rows_window(["length"], "block")), lit(0)
    )
    blocks = chunks.groupBy("length", "block").count().withColumn("before", rank_offset)
    rank_in_block = (
        row_number().over(Window.partitionBy("length", "block").orderBy("piece")) - 1
    )
    return chunks.join(blocks, ["length", "block"]).withColumn(
        "rank", col("before") + rank_in_block
    )


def _compute_length_histogram(chunks: DataFrame, max_length: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    return histogram


def _assign_slots(
    chunks: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    # The plan is small: each length adds at most three patterns, and each pattern has fewer than
    # sqrt(2 * max_length) distinct lengths.
    slots = list(_iter_slots(plan_patterns(histogram, max_length)))
    # Use an Arrow table; a list would start a second set of Python workers on each executor.
    columns = [
        pa.array([slot[i] for slot in slots], pa.int64())
        for i in range(len(_SLOT_COLUMNS))
    ]
    slots = broadcast(
        chunks.sparkSession.createDataFrame(pa.table(columns, names=_SLOT_COLUMNS))
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    chunks = chunks.select(col("length").cast("long"), struct("*").alias("piece"))
    packed_chunks = _rank_within_length(chunks, histogram).join(slots, join_condition)
    return packed_chunks.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def pack_chunks(chunks: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, whose ``length`` must be 1 to ``max_length``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are ordered by
    content, so the assignment is deterministic. Other columns are passed through.
    """
    chunks = materialize_as_parquet(chunks.drop("sequence_id", "offset"))
    return _assign_slots(
        chunks, _compute_length_histogram(chunks, max_length), max_length
    )


def choose_max_chunk_length(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> int:
    """Halve the chunk length, starting from ``max_length``, until padding is within tolerance."""
    min_sequences = math.ceil(sum(map(math.prod, histogram.items())) / max_length)
    max_chunk_length = max_length
    while (
        plan_patterns(histogram, max_length).total() * (1 - max_padding) > min_sequences
    ):
        max_chunk_length, split_histogram = max_chunk_length // 2, Counter()
        for length, count in histogram.items():
            split_histogram.update(
                {
                    max_chunk_length: count * (length // max_chunk_length),
                    length % max_chunk_length: count,
                }
            )
        histogram = {
            length: count for length, count in split_histogram.items() if length
        }
    return max_chunk_length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    max_padding: float = 0.03,
    payload: Column | str = "ids",
) -> DataFrame:
    """Combine `tokenize_and_chunk` and `pack_chunks`, splitting only as needed to limit padding.

    Documents are first split every ``max_length`` tokens. All are re-chunked at a smaller size only
    if the padding fraction exceeds ``max_padding``, e.g. when every chunk is just over half a
    sequence. Each chunk includes ``payload``, such as a checksum, in place of its ``ids``.
    """

    def build_chunks(max_chunk_length: int) -> tuple[DataFrame, dict[int, int]]:
        chunks = tokenize_and_chunk(docs, tokenizer_file, end_id, max_chunk_length)
        chunks = materialize_as_parquet(
            chunks.select("doc_id", "start", "length", payload, "doc_tokens")
        )
        return chunks, _compute_length_histogram(chunks, max_chunk_length)

    chunks, histogram = build_chunks(max_length)
    if (
        max_chunk_length := choose_max_chunk_length(histogram, max_length, max_padding)
    ) < max_length:
        chunks, histogram = build_chunks(max_chunk_length)
    return _assign_slots(chunks, histogram, max_length)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, keeping the binary ``ids`` format.

    A sequence is padded to ``max_length`` unless its length, ``n_tokens``, is a power of two.
    ``doc_ids`` and ``lengths`` list its chunks in order, for building attention masks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    n_padding = f"if(bit_count(n_tokens) = 1, 0, {max_length} - n_tokens)"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {n_padding}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        f"concat(aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)), {padding}) AS ids",
    )
