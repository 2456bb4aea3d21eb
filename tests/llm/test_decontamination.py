"""Test decontamination with a synthetic benchmark and synthetic documents."""

import re

import pytest

from airledger.llm import queries
from airledger.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

STORY_TEMPLATE = (
    "{} walks {} {} to the market and buys {} baskets of plums. {} then meets {}, who has carried "
    "{} baskets for {} {}. How many baskets do {} and {} have together?"
)


def render_story(slot_values):
    return STORY_TEMPLATE.format(*slot_values.split("|"))


BENCHMARK_ITEM = render_story("Maya|3|km|7|Maya|Omar|12|2|km|Maya|Omar")
LONG_ITEM = generate_text("long item", 70)
SHORT_ITEM = "Which ocean lies west of Peru?"

BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, LONG_ITEM),
    (3, SHORT_ITEM),
    (4, "Yes."),
    (5, None),
    (6, ""),
]

# (passage, matching benchmark item ID, whether the item's parameters were changed)
CONTAMINATED_CASES = [
    (BENCHMARK_ITEM, 1, False),
    (BENCHMARK_ITEM.upper().replace(" ", "\n").replace(",", " —"), 1, False),
    (render_story("Li|4.5|miles|nine|Li|Ann|1,200|1|mile|Li|Ann"), 1, True),
    (render_story("Jo Ann|8|m|twenty-one|Jo Ann|Éva|8|6|m|Jo Ann|Éva"), 1, True),
    (" ".join(LONG_ITEM.split()[20:40]), 2, False),
    (SHORT_ITEM, 3, False),
]
CLEAN_TEXTS = [
    render_story("Li|4|km|9|Sam|Ann|5|1|hours|Ivo|Uma"),
    render_story("Li|4|km|9|Li|Li|5|1|km|Li|Li"),
    "Maya walks 3 km to the market and back. Yes.",
    " ".join(LONG_ITEM.split()[20:30]),
    " ".join(reversed(LONG_ITEM.split())),
]


def items(spark, rows):
    return with_clashing_columns(table(spark, rows, "item_id bigint, text string"))


@pytest.fixture(scope="module")
def rows():
    passages = [passage for passage, _, _ in CONTAMINATED_CASES] + CLEAN_TEXTS
    injected_rows = [
        (n, f"{generate_text(n, 40)}. {text} {generate_text(-n, 9)}")
        for n, text in enumerate(passages)
    ]
    text_with_trailing_item = f"{generate_text('far', 100_000)} {BENCHMARK_ITEM}"
    return injected_rows, [
        (100, text_with_trailing_item),
        (None, BENCHMARK_ITEM),
        (101, BENCHMARK_ITEM),
        (101, BENCHMARK_ITEM),
    ]


def test_flags_copies_and_consistent_variants(spark, rows):
    injected_rows, verbatim_rows = rows
    docs = make_documents_df(
        spark, injected_rows + verbatim_rows + make_edge_case_rows()
    )
    result = flag_contaminated(docs, items(spark, BENCHMARK))
    assert to_multiset(result.drop("coverage")) == to_multiset(
        [
            (n, True, 1, item_id, is_variant)
            for n, (_, item_id, is_variant) in enumerate(CONTAMINATED_CASES)
        ]
        + [(doc_id, True, 1, 1, False) for doc_id, _ in verbatim_rows]
        + [
            (doc_id, False, 0, None, False)
            for doc_id, _ in injected_rows[len(CONTAMINATED_CASES) :]
            + make_edge_case_rows()
        ]
    )


def test_clean_documents_pass_through_unchanged(spark, rows):
    injected_rows, verbatim_rows = rows
    docs = make_documents_df(
        spark, injected_rows + verbatim_rows + make_edge_case_rows()
    )
    clean_df = drop_contaminated(docs, items(spark, BENCHMARK))
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        injected_rows[len(CONTAMINATED_CASES) :] + make_edge_case_rows()
    )


def test_breaks_ties_by_lowest_item_id(spark):
    result = flag_contaminated(
        make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
        items(spark, [(8, BENCHMARK_ITEM), (7, BENCHMARK_ITEM)]),
    )
    assert to_multiset(result) == to_multiset([(1, True, 2, 7, 1.0, False)])


def test_matches_substring_search_on_sample_corpus(spark, data):
    def load_normalized_texts(table_name):
        rows = queries.read_table(spark, data["sf0.01"], table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    benchmark_texts = load_normalized_texts("benchmark").values()
    contaminated_ids = {
        n
        for n, text in load_normalized_texts("documents").items()
        if any(item in text for item in benchmark_texts)
    }
    result = queries.benchmark_decontamination(spark, data["sf0.01"]).where(
        "contaminated"
    )
    assert (
        contaminated_ids
        and {row.doc_id for row in result.collect()} == contaminated_ids
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), items(spark, BENCHMARK)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]), items(spark, [])
        ).count()
        == 1
    )
