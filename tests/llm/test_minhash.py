"""Test near-duplicate grouping against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from airledger.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def get_shingles(text, size):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def group_duplicates_brute_force(rows, size):
    doc_shingles = [(doc_id, get_shingles(text, size)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    component_ids = find_connected_components(dict(valid_docs), edges)
    for doc_id, shingles in doc_shingles:
        yield doc_id, len(shingles), component_ids.get(
            doc_id, doc_id
        ), component_ids.get(doc_id, doc_id) == doc_id


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = generate_text((seed, i), 1)
    return " ".join(words)


def make_edge_cases():
    """Build transitive chains, near-threshold clusters and texts dominated by a shared passage."""
    chain_words = generate_text("road", 400).split()
    base_text = generate_text("base", 100)
    passage = generate_text("passage", 80)
    boundary_words = generate_text("edge", 60).split()
    texts = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)]
    texts += [apply_random_edits(base_text, 1 + n % 4, n) for n in range(300)]
    texts += [f"{passage} {generate_text(n, n % 40)}" for n in range(8, 120)]
    texts += [" ".join(boundary_words[:n]) for n in (43, 53)] + [
        " ".join(boundary_words[::-1][:n]) for n in (42, 52)
    ]
    texts += [generate_text("copied", 50)] * 30 + [
        generate_text("copied", 50).upper().replace(" ", "\n ")
    ]
    texts += ["a b", "A  B", "a b c", "É", "é", "la " * 500, "la " * 5]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_match_brute_force(spark, size):
    rows = make_edge_cases() + make_edge_case_rows()
    result = near_duplicate_groups(
        make_documents_df(spark, rows), MinHashConfig(shingle_words=size)
    )
    assert to_multiset(result) == to_multiset(group_duplicates_brute_force(rows, size))


def test_keeps_one_unchanged_document_per_group(spark):
    text = generate_text("kept", 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 0)),
        (4, text),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {rows[1], *make_edge_case_rows()}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (3, " "), (4, " ")]])
def test_empty_input_and_blank_texts_have_no_duplicates(spark, rows):
    assert to_multiset(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset(group_duplicates_brute_force(rows, 5))
