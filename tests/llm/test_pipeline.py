"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from airledger.distributed.frames import materialize_as_parquet
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text("benchmark item", 30)
DUPLICATED_TEXT = f"{generate_text('opening', 150)}\n{generate_text('ending', 150)}"
FOOTER = "Page {} of this archive, all rights reserved"

INJECTED_DOCS = [
    (100, generate_text("foreign", 80, "θα λο πυ ξε".split()), None),
    (101, FOOTER.format(101), "xx"),
    (102, DUPLICATED_TEXT, "xx"),
    (103, DUPLICATED_TEXT, "xx"),
    (104, f"{DUPLICATED_TEXT} more", "xx"),
    (105, f"{generate_text('around', 50)} {BENCHMARK_ITEM}", "xx"),
]


def write_corpus(spark, data_dir, rows):
    docs = make_documents_df(spark, rows, "lang string").withColumn(
        "n_chars", expr("bigint(len(text))")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, f"{generate_text(n, 60 + n)}\n{FOOTER.format(n)}", "xx") for n in range(60)
    ]
    edge_case_rows = [
        (*row, None) for row in make_edge_case_rows() if row[0] not in (9003, 9004)
    ]
    docs = write_corpus(spark, tmp_path, clean_rows + INJECTED_DOCS + edge_case_rows)
    dropped_ids_by_stage = [
        [100, 9000, 9001, 9002, None],
        [101],
        [103, 104, 9050],
        [105],
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        assert to_multiset(docs.select("doc_id")) == to_multiset(
            output_df.select("doc_id")
        ) + to_multiset(zip(dropped_ids))
        docs = output_df
    expected_texts = [
        clean_rows[0][:2],
        *((n, generate_text(n, 60 + n)) for n in range(1, 60)),
    ]
    result = docs.where("doc_id < 100").select("doc_id", "text", "n_chars")
    assert to_multiset(result) == to_multiset(
        (n, text, len(text)) for n, text in expected_texts
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert to_multiset(chunks_df.where("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


@pytest.mark.parametrize("name", ["line_dedup", "benchmark_decontamination"])
def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path, name):
    docs = write_corpus(
        spark, tmp_path, [(*row, None) for row in make_edge_case_rows()]
    )
    assert to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    ) == to_multiset(docs)


def test_strip_boilerplate_scales_linearly_with_line_count(spark):
    body = generate_text("many lines", 100_000).replace(" ", "\n")
    rows = [(n, f"{generate_text(n, 9)}\n{FOOTER.format(n)}") for n in range(5)]
    docs = make_documents_df(spark, [*rows, (5, f"{body}\n{FOOTER.format(5)}")])
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs, "")
    assert stripped_df.where("doc_id = 5").first().text == body


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
