"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row document at line lines tokens leaf template dropped bucket node component count kept "
    "length start score label draw cut place n band item window host path rule a.b"
).split()


def generate_text(
    seed: Hashable, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and long texts, null and reused ids, and a duplicate."""
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "naïve\u00a0café 語 🙂\x00\x1f"]
    texts.append(generate_text("long", 200_000))
    duplicate_row = (first_id + 50, generate_text("twice", 60))
    shared_id = first_id + 51
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("first under an id", 60)),
        (shared_id, generate_text("second under an id", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with id, text and ``extra_schema`` columns, plus `CLASHING_COLUMNS`."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(table(spark, rows, schema))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions via Arrow, so no Python worker is needed."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
