"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Texts are read twice, without case and punctuation: as they are worded, and as a template in which
each number, name and unit is a typed placeholder. Windows of both readings are hash-joined with
those of the benchmark. A template match counts only if its slots are filled consistently: what
is one value in the item is one value in the document, and two names stay two names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    flatten,
    shiftright,
    size,
    struct,
)

from airledger.distributed.frames import join_summary, materialize_as_parquet
from airledger.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_documents,
    select_keyed_texts,
    join_lookup,
    row_key,
    sanitize_text,
)
from airledger.llm.kernels import templates
from airledger.session import limit_arrow_batch_size

# The Bloom filter uses one 64-bit word per benchmark window, capped at 32 MB. Past the cap, the
# only effect is that more false positives reach the join.
_MAX_BLOOM_WORDS = 1 << 22

_WINDOW_SCHEMA = "templated boolean, window bigint, at int, slots array<bigint>"


@dataclass(frozen=True)
class MatchConfig:
    """When a document holds a benchmark item.

    Windows of ``window`` tokens must cover ``min_tokens`` of the item's tokens, or the share
    ``short_coverage`` of a short item's. A template must also be covered to ``template_coverage``,
    by passages in which the share ``slot_agreement`` of the slot assignments is free of conflicts.
    An item with fewer than ``min_item_tokens`` tokens is too common to tell anything.
    """

    window: int = 8
    min_tokens: int = 13
    short_coverage: float = 0.8
    template_coverage: float = 0.5
    slot_agreement: float = 0.9
    min_item_tokens: int = 4


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    n_words = min(1 << n_windows.bit_length(), _MAX_BLOOM_WORDS)
    probes = [shiftright("window", shift) for shift in templates.PROBE_SHIFTS]
    bits = windows.select(explode(array(*probes)).alias("bit"))
    bits_by_word = bits.groupBy(
        expr(f"shiftright(bit, 6) & {n_words - 1}").alias("word")
    )
    bitmasks = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
    ).toArrow()
    bloom = np.zeros(n_words, np.int64)
    bloom[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select(
        row_key("item_id").alias("item"), sanitize_text().alias("text")
    )
    item_windows = items.distinct().mapInArrow(
        partial(
            templates.item_windows,
            width=config.window,
            min_width=config.min_item_tokens,
        ),
        f"item {ROW_KEY_TYPE}, item_tokens bigint, {_WINDOW_SCHEMA}",
    )
    item_windows = materialize_as_parquet(
        item_windows.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    )
    counts_by_width = dict(item_windows.groupBy(size("item_slots")).count().collect())
    bloom = _build_bloom_filter(item_windows, sum(counts_by_width.values()))
    doc_windows = select_keyed_texts(docs).mapInArrow(
        partial(
            templates.document_windows, widths=sorted(counts_by_width), bloom=bloom
        ),
        f"row {ROW_KEY_TYPE}, {_WINDOW_SCHEMA}",
    )
    return join_lookup(doc_windows, item_windows, ["window", "templated"], "inner")


def _find_consistent_passages(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Group matched windows into passages and keep those with consistent slot assignments.

    Windows in a passage share one document-to-item offset, so the item's length bounds its size.
    """
    filled_slots_sql = "filter(arrays_zip(item_slots, slots), slot -> slot.slots != 0)"
    passages = windows.groupBy(
        "row", "item", "item_tokens", "templated", expr("at - item_at AS shift")
    ).agg(
        expr("collect_set(sequence(item_at, item_at + size(slots) - 1)) AS covered"),
        expr(f"array_distinct(flatten(collect_set({filled_slots_sql}))) AS filled"),
    )
    name_slots = expr(f"filter(filled, slot -> slot.slots & 3 = {templates.NAME})")
    value_conflicts_sql = "size(filled) - size(array_distinct(filled.item_slots))"
    name_collisions_sql = "size(names) - size(array_distinct(names.slots))"
    n_consistent = expr(
        f"size(filled) - greatest({value_conflicts_sql}, {name_collisions_sql})"
    )
    return passages.withColumn("names", name_slots).where(
        n_consistent >= size("filled") * config.slot_agreement
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) contained in each document.

    Returns the document's ``row`` key, ``item_id``, ``coverage`` (the fraction of the item that
    matched) and ``reparameterised`` (true if coverage is higher with different slot values than
    verbatim). Duplicate rows in either input count once.
    """
    passages = _find_consistent_passages(
        _match_windows(docs, benchmark, config), config
    )
    passages = passages.withColumn("covered", array_distinct(flatten("covered")))
    candidates = passages.groupBy("row", "item", "item_tokens", "templated").agg(
        expr("size(array_distinct(flatten(collect_set(covered)))) AS n_covered"),
        expr(
            "bool_or(exists(filled, slot -> slot.item_slots != slot.slots)) AS changed"
        ),
    )
    coverage = col("n_covered") / col("item_tokens")
    meets_threshold = (col("n_covered") >= config.min_tokens) | (
        coverage >= config.short_coverage
    )
    valid_matches = candidates.where(
        meets_threshold & (~col("templated") | (coverage >= config.template_coverage))
    )
    best_match = F.max(
        struct(coverage.alias("coverage"), (~col("changed")).alias("as_worded"))
    )
    matches = valid_matches.groupBy("row", "item").agg(best_match.alias("best"))
    return matches.selectExpr(
        "row",
        "item.doc_id AS item_id",
        "best.coverage",
        "NOT best.as_worded AS reparameterised",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The best match has the highest coverage, with ties broken by lowest ``item_id``, and uses the
    columns of `find_benchmark_matches`. Null and empty texts in either input never match. If the
    benchmark is empty, no documents are flagged.
    """
    best_match = expr(
        "min(struct(-coverage AS missing, item_id, reparameterised)) AS best"
    )
    matches = find_benchmark_matches(docs, benchmark, config).groupBy("row")
    matches = matches.agg(count("*").alias("n_items"), best_match)
    return join_summary(
        docs.select(row_key().alias("row")), matches, ["row"], "left"
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "nvl(-best.missing, 0) AS coverage",
        "nvl(best.reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents, unchanged, that hold no benchmark item."""
    contaminated_keys = materialize_as_parquet(
        find_benchmark_matches(docs, benchmark, config).select("row")
    )
    return join_lookup(
        select_keyed_documents(docs), contaminated_keys, ["row"], "anti"
    ).select("document.*")
