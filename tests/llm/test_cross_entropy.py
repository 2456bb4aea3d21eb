"""Test cross-entropy difference against leave-one-out reference n-gram models."""

import math
from collections import Counter

import pytest

from airledger.llm import cross_entropy
from airledger.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)

END, UNKNOWN = "</s>", "<unk>"


def extract_ngrams(tokens, order):
    padded = [END] * (order - 1) + tokens
    return [tuple(padded[i : i + order]) for i in range(len(tokens))]


def reference_cross_entropy(tokens, corpus, vocab_size, scale, order, smoothing):
    ngram_counts = Counter(
        g for text in corpus for n in range(order) for g in extract_ngrams(text, n + 1)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    bits = 0.0
    for ngram in extract_ngrams(tokens, order):
        prob = (ngram_counts[ngram[-1:]] + scale) / (
            context_counts[()] + scale * vocab_size
        )
        for n in range(2, order + 1):
            prior = scale * smoothing
            prob = (ngram_counts[ngram[-n:]] + prior * prob) / (
                context_counts[ngram[-n:-1]] + prior
            )
        bits -= math.log2(prob)
    return bits / len(tokens)


def make_target_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize("order", [2, 3, 12])
def test_losses_match_reference_implementation(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "_GRAMS_PER_SHARD", 300 if order < 12 else 3000)
    monkeypatch.setattr(cross_entropy, "_BLOCK_BYTES", 400)
    texts = [generate_text(n, n, ["ka", "lo", "mi"]) for n in range(40)] + [
        None,
        "kaka kaka",
    ] * 2
    target_ids = range(0, len(texts), 3)
    word_counts = Counter(word for n in target_ids for word in words_of(texts[n]))
    corpus = [
        [w if word_counts[w] >= 2 else UNKNOWN for w in words_of(text)] + [END]
        for text in texts
    ]
    vocab_size = 2 + sum(count >= 2 for count in word_counts.values())
    scale = sum(map(len, corpus)) / sum(len(corpus[n]) for n in target_ids)
    docs = make_documents_df(spark, enumerate(texts))
    target = make_target_df(spark, [*target_ids, 0, None, 999])
    result = cross_entropy_difference(docs, target, order, smoothing=5.0).collect()
    assert len(result) == len(texts)
    for row in result:
        tokens, other_ids = corpus[row.doc_id], set(range(len(corpus))) - {row.doc_id}
        target_loss = reference_cross_entropy(
            tokens,
            [corpus[n] for n in other_ids if n in target_ids],
            vocab_size,
            1,
            order,
            5.0,
        )
        general_loss = reference_cross_entropy(
            tokens, [corpus[n] for n in other_ids], vocab_size, scale, order, 5.0
        )
        assert row[1:] == pytest.approx(
            (len(tokens) - 1, target_loss, general_loss, target_loss - general_loss)
        )


def test_large_vocabulary_is_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "_GRAMS_PER_SHARD", 70_000)
    tokens = [*map(str, range(150_000)), END]
    docs = make_documents_df(spark, [(n, " ".join(tokens[:-1])) for n in range(2)])
    result = cross_entropy_difference(
        docs, make_target_df(spark, range(2)), smoothing=5.0
    ).collect()
    expected = reference_cross_entropy(tokens, [tokens], len(tokens) + 1, 1, 2, 5.0)
    assert [row.target_loss for row in result] == pytest.approx([expected] * 2)


def test_in_domain_documents_outside_target_set_score_lowest(spark):
    syllable_sets = [["ka", "lo", "mi"], ["mi", "su", "te"]]
    rows = [
        (n, generate_text(n, 80, syllable_sets[n % 2])) for n in range(80)
    ] + make_edge_case_rows()
    result = cross_entropy_difference(
        make_documents_df(spark, rows), make_target_df(spark, range(0, 40, 2))
    )
    result = result.collect()
    assert to_multiset([row.doc_id] for row in result) == to_multiset(
        row[:1] for row in rows
    )
    assert all(math.isfinite(row.score) for row in result)
    scores = {row.doc_id: row.score for row in result}
    assert (
        max(scores[n] for n in range(40, 80, 2))
        < 0
        < min(scores[n] for n in range(1, 80, 2))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "")], [(1, "a text, alone")], [(1, None), (2, "two words")]]
)
def test_empty_target_set_gives_uniform_target_model(spark, rows):
    result = cross_entropy_difference(
        make_documents_df(spark, rows), make_target_df(spark, [])
    )
    assert [row.target_loss for row in result.collect()] == pytest.approx(
        [1.0] * len(rows)
    )
