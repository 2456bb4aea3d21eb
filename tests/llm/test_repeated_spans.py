"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from airledger.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def remove_spans_brute_force(rows, window):
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), frozenset(
            removed_positions
        ), deduplicated_text


def check(spark, rows, window, **kwargs):
    result = remove_repeated_spans(
        make_documents_df(spark, rows), window, **kwargs
    ).collect()
    removed_positions = [
        frozenset(
            i for start, length in row.removed for i in range(start, start + length)
        )
        for row in result
    ]
    actual = [
        (*row[:3], positions, row.text)
        for row, positions in zip(result, removed_positions)
    ]
    assert to_multiset(actual) == to_multiset(remove_spans_brute_force(rows, window))
    return {row.doc_id: row.n_removed for row in result}


@pytest.mark.parametrize("bucket_rows", [500, 2])
def test_matches_brute_force_on_injected_passages_and_edge_cases(spark, bucket_rows):
    passage = generate_text("passage", 60)
    window_length_text = generate_text("exact", 35)
    short_text = generate_text("short", 34)
    rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 40 - n)}")
        for n in range(1, 40)
    ]
    rows += [
        (100, f"a {window_length_text} b"),
        (101, "c\n" + window_length_text.replace(" ", "\t \r\n") + " d"),
        (102, f"e {short_text} f"),
        (103, f"g {short_text} h"),
        (104, f"{generate_text('inner', 40)} between {generate_text('inner', 40)}"),
        (105, "echo " * 35),
        (106, "again " * 36),
        (107, "tick tock " * 2000),
        (108, window_length_text.upper()),
        *make_edge_case_rows(),
    ]
    n_removed = check(spark, rows, 35, bucket_rows=bucket_rows)
    assert [n_removed[doc_id] for doc_id in range(100, 109)] == [
        35,
        35,
        0,
        0,
        80,
        0,
        36,
        4000,
        0,
    ]


@pytest.mark.parametrize(("window", "bucket_rows"), [(1, 500), (7, 500), (11, 40)])
def test_handles_minimiser_ties_with_small_vocabulary(spark, window, bucket_rows):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab" + "c" * (n % 2), k=n % 60)) for n in range(150)]
    check(spark, [*enumerate(texts), (150, "z")], window, bucket_rows=bucket_rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_from_empty_null_or_short_input(spark, rows):
    check(spark, rows, 35)
