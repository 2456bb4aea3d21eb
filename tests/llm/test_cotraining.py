"""Test the quality classifier's accuracy on documents with held-out labels."""

import pytest

from airledger.llm.cotraining import CoTrainingConfig, score_quality
from airledger.llm.queries import read_table
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, label int")


def test_holdout_accuracy_and_calibration(spark, data):
    labels = read_table(spark, data["sf0.01"], "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    docs = read_table(spark, data["sf0.01"], "documents")
    result = score_quality(
        docs, labels.where("doc_id % 3 != 0"), ["source", "lang", "n_chars"]
    )
    holdout = result.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert (holdout.keep == holdout.label).groupby(holdout.label).mean().min() >= 0.9
    assert ((holdout.score - holdout.label) ** 2).mean() < 0.02


def test_cotraining_propagates_labels_across_views(spark):
    """Learn two vocabularies seen only in unlabelled documents via sources that have labels."""
    syllable_sets = [["ba", "be"], ["di", "do"], ["fa", "fu"], ["ki", "ko"]]
    rows = [
        (n, generate_text(n, 60, syllable_sets[n % 2]), f"site{n % 2}")
        for n in range(400)
    ]
    rows += [
        (n, generate_text(n, 60, syllable_sets[2 + n % 2]), f"site{n % 2}")
        for n in range(400, 800)
    ]
    rows += [
        (n, generate_text(n, 60, syllable_sets[2 + n % 2]), "new site")
        for n in range(800, 900)
    ]
    docs = make_documents_df(spark, rows, "source string")
    labels = make_labels_df(spark, [(n, n % 2) for n in range(400)])

    def mean_absolute_error(rounds):
        result = score_quality(
            docs, labels, ["source"], CoTrainingConfig(rounds=rounds)
        )
        return (
            result.where("doc_id >= 800")
            .selectExpr("avg(abs(score - doc_id % 2))")
            .first()[0]
        )

    assert mean_absolute_error(rounds=1) < 0.15 < 0.3 < mean_absolute_error(rounds=0)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(9003, 1)],
        [(9003, 0), (9050, 1), (9050, 1), (9004, 0), (9004, 1), (None, 1), (1, None)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    sizes = [None, float("nan"), -3.0, float("inf")]
    rows = [
        (*row, [None, "web"][n % 2], sizes[n % 4])
        for n, row in enumerate(make_edge_case_rows())
    ]
    docs = make_documents_df(spark, rows, "source string, size double")
    result = score_quality(
        docs, make_labels_df(spark, labels), ["source", "size"]
    ).collect()
    assert to_multiset([row.doc_id] for row in result) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for row in result for score in row[1:4])
    assert sum(row.score == 0 and not row.keep for row in result) == 4
    assert labels or {row.score for row in result} == {0, 0.5}


def test_empty_input(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)]), []
        ).collect()
        == []
    )
