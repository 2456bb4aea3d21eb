"""Test line deduplication on synthetic pages with known boilerplate."""

import math
import re
from collections import defaultdict

import pytest

from airledger.llm import queries
from airledger.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

NAMES = "Ada Bo Cy Di Ed Flo Gus Hal Ida Jo Kit Lou".split()


def make_body(n):
    return f"{generate_text(n, 12)}\n\n  Posted by {generate_text(-n - 1, 5)}\r\n{n} {n * 7} {n * 9}"


def make_page(n):
    return "\n".join(
        [
            f"Posted by {NAMES[n]} in the {'garden' if n % 2 else 'kitchen'} forum",
            make_body(n),
            f"{n + 2}  comments\ton this post\r",
            "Posted by mail? Write to us instead",
            f"Contact {NAMES[n]}@example.org",
        ]
    )


@pytest.fixture(scope="module")
def pages():
    return [(n, make_page(n)) for n in range(12)]


def test_replaces_variable_fields_with_wildcards(spark, pages):
    result = find_recurring_lines(make_documents_df(spark, pages)).select(
        "at", "template", "n_documents"
    )
    assert to_multiset(result) == {
        (0, "Posted by <*> in the <*> forum", 12): 12,
        (5, "<*> comments on this post", 12): 12,
        (6, "Posted by mail? Write to us instead", 12): 12,
        (7, "Contact <*>", 12): 12,
    }


def test_drops_only_recurring_templates(spark, pages):
    infrequent_rows = [
        (20 + n, f"{generate_text(20 + n, 9)}\nSeen in four documents")
        for n in range(4)
    ]
    duplicate_rows = [(30 + n, "An exact copy\nof one document") for n in range(9)]
    repeated_line_rows = [(40, "a refrain within one song\n" * 20)]
    unchanged_rows = [
        *infrequent_rows,
        *duplicate_rows,
        *repeated_line_rows,
        *make_edge_case_rows(),
    ]
    footer = "Posted by mail? Write to us instead"
    footer_rows = [
        (50, footer),
        (None, f"no id\n{footer}"),
        *[(51, f"{footer}\nsame row")] * 2,
    ]
    footer_rows.append((52, f"{footer}\n" * 30_000 + "last"))
    result = drop_template_lines(
        make_documents_df(spark, pages + unchanged_rows + footer_rows)
    )
    assert to_multiset(result.select("doc_id", "text", "n_dropped")) == to_multiset(
        [(n, make_body(n), 4) for n in range(12)]
        + [(*row, 0) for row in unchanged_rows]
        + [
            (50, "", 1),
            (None, "no id", 1),
            *[(51, "same row", 1)] * 2,
            (52, "last", 30_000),
        ]
    )


def test_keep_first_preserves_lines_in_first_document(spark, pages):
    result = drop_template_lines(make_documents_df(spark, pages[::-1]), keep_first=True)
    expected = [(0, make_page(0), 8), *((n, make_body(n), 8) for n in range(1, 12))]
    assert to_multiset(result.select("doc_id", "text", "n_lines")) == to_multiset(
        expected
    )


def test_full_similarity_generalises_only_masked_fields(spark, pages):
    result = find_recurring_lines(
        make_documents_df(spark, pages), TemplateTreeConfig(similarity=1.0)
    )
    assert {row.at for row in result.collect()} == {5, 6, 7}


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_long_lines_shared_by_two_or_more_dissimilar_texts(spark, keep_first):
    rows, expected = [], []
    for n_texts in (2, 3, 4):
        for n in range(10 * n_texts, 11 * n_texts):
            text = f"{generate_text(n, 20)}\n{generate_text(f'in {n_texts} texts', 5)}"
            rows.append((n, text))
            expected.append(
                (n, text if keep_first and n % 10 == 0 else generate_text(n, 20))
            )
    article = generate_text("article", 60)
    quote = generate_text("quote", 30)
    for n, body in enumerate(
        [article, article, f"{article}\nupdated", generate_text("reply", 60)], 50
    ):
        rows.append((n, f"{quote}\n{body}"))
        expected.append(rows[-1] if keep_first and article in body else (n, body))
    variable_field_rows = [
        (n, f"{generate_text(n, 20)}\nThis page was read {n} times") for n in (60, 61)
    ]
    result = drop_template_lines(
        make_documents_df(spark, rows + variable_field_rows), keep_first=keep_first
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        expected + variable_field_rows
    )


def find_exact_repeated_lines(rows):
    """Return long lines (as word tuples) that recur in a text dissimilar to the first containing them."""
    texts_by_line = defaultdict(list)
    for _, text in sorted(rows):
        for line in text.split("\n"):
            if len(words := tuple(words_of(line))) >= 5:
                texts_by_line[words].append(text)

    def are_dissimilar(*texts):
        a, b = (set(zip(*(words_of(text)[i:] for i in range(5)))) for text in texts)
        return 2 * len(a & b) < len(a | b)

    return {
        words
        for words, (first, *others) in texts_by_line.items()
        if any(are_dissimilar(first, other) for other in others)
    }


def remove_templates_brute_force(rows):
    """Yield each document with its recurring lines removed, using an in-memory template tree."""
    texts_by_signature = defaultdict(set)
    signatures = {}
    for _, text in rows:
        for line in filter(words_of, text.split("\n")):
            masked = [
                "<*>" if re.search(r"[0-9@]|://", word) else word
                for word in words_of(line)
            ]
            tokens = words_of(line) if set(masked) == {"<*>"} else masked
            signatures[line] = (len(masked), *masked[:2]), tuple(tokens)
            texts_by_signature[signatures[line]].add(text)
    support = defaultdict(int)
    for (leaf, tokens), texts in texts_by_signature.items():
        for indexed_token in enumerate(tokens):
            support[leaf, indexed_token] += len(texts)

    def build_template(leaf, tokens):
        counts = [support[leaf, indexed_token] for indexed_token in enumerate(tokens)]
        min_support = min(
            sorted(counts, reverse=True)[: max(math.ceil(len(tokens) * 3 / 5), 3)]
        )
        return tuple(
            token if n >= min_support else "<*>" for token, n in zip(tokens, counts)
        )

    texts_by_template = defaultdict(set)
    for signature, texts in texts_by_signature.items():
        texts_by_template[build_template(*signature)] |= texts
    recurring_lines = {
        line
        for line, signature in signatures.items()
        if len(texts_by_template[build_template(*signature)]) >= 5
    }
    exact_repeats = find_exact_repeated_lines(rows)
    recurring_lines |= {
        line for line in signatures if tuple(words_of(line)) in exact_repeats
    }
    for doc_id, text in rows:
        yield doc_id, "\n".join(
            line for line in text.split("\n") if line not in recurring_lines
        )


def test_matches_brute_force_on_sample_corpus(spark, data):
    rows = (
        queries.read_table(spark, data["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.line_dedup(spark, data["sf0.01"]).select("doc_id", "text")
    assert (
        to_multiset(result)
        == to_multiset(remove_templates_brute_force(rows))
        != to_multiset(rows)
    )


def test_empty_input(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []
