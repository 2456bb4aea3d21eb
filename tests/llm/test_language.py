"""Test language identification accuracy on held-out texts in synthetic languages."""

import pytest

from airledger.llm import queries
from airledger.llm.language import fit_languages
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Language "cc" uses two scripts, which a single centroid would represent poorly.
LANGUAGE_SYLLABLES = [
    ("aa", "ka ki ku ma mi mu na ni nu".split()),
    ("bb", "sch ung ein ber ich ver".split()),
    ("cc", "do ro go lo zo po".split()),
    ("cc", "до ро го ло зо по".split()),
]


def sample(doc_ids):
    return [
        (
            n,
            generate_text(n, 3 + n % 57, LANGUAGE_SYLLABLES[n % 4][1]),
            LANGUAGE_SYLLABLES[n % 4][0],
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, generate_text(3, 9), None),
    ]
    return fit_languages(
        make_documents_df(spark, sample(range(600)) + invalid_rows, "lang string"),
        4,
        120,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = sample(range(1000, 1200))
    result = model.identify(
        make_documents_df(spark, [row[:2] for row in rows])
    ).collect()
    expected = [(doc_id, lang, False) for doc_id, _, lang in rows]
    assert to_multiset(
        (row.doc_id, row.lang_pred, row.rejected) for row in result
    ) == to_multiset(expected)
    assert min(row.score for row in result if len(row.document.text) > 200) > 0.9


def test_rejects_unknown_languages_but_reports_nearest_match(spark, model):
    unknown_language_texts = [
        generate_text(1, 50, "θα λο πυ ξε".split()),
        generate_text(2, 50, "qw xy fj wh yt".split()),
    ]
    for row in model.identify(
        make_documents_df(spark, enumerate(unknown_language_texts))
    ).collect():
        assert row.rejected and row.lang_pred in {"aa", "bb", "cc"}


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 🙂")]
    result = model.identify(make_documents_df(spark, rows)).collect()
    assert to_multiset(row.document[:2] for row in result) == to_multiset(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.document.text or ""))
        assert 0 <= row.score <= 1 and (row.lang_pred != "und") == has_letter
        assert has_letter or (row.rejected and row.score == 0)


def test_empty_training_set(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    model = fit_languages(empty_df)
    assert model.identify(empty_df).collect() == []
    result = model.identify(make_documents_df(spark, [(1, "words"), (2, None)])).drop(
        "document"
    )
    assert to_multiset(result) == to_multiset(
        [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )


def test_holdout_accuracy_on_sample_corpus(spark, data):
    docs = queries.read_table(spark, data["sf0.01"], "documents")
    result = (
        queries.language_id(spark, data["sf0.01"])
        .join(docs, "doc_id")
        .where("held_out")
    )
    accuracy, rejection_rate = result.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.97 and rejection_rate < 0.05
