"""Off-heap memory usage of the text operators. All test texts are synthetic."""

from concurrent.futures import ProcessPoolExecutor
from itertools import islice, product
from multiprocessing import get_context
from pathlib import Path

import psutil
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm import queries
from airledger.llm.decontamination import flag_contaminated
from airledger.llm.kernels import encoding
from airledger.llm.language import fit_languages
from airledger.llm.minhash import near_duplicate_groups
from airledger.session import limit_arrow_batch_size
from tests.llm.corpora import generate_text

OPERATORS = {
    "language": fit_languages,
    "minhash": near_duplicate_groups,
    "decontamination": lambda docs: flag_contaminated(
        docs, docs.toDF("item_id", "text", "lang")
    ),
    "packing": queries.packing_manifest,
}


def measure_batch_sizes(session):
    def emit_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    texts = session.range(0, 2000, 1, 1).selectExpr(
        "concat(id, repeat(' word', 2000)) AS text"
    )
    return [
        row.n_bytes
        for row in texts.mapInArrow(emit_batch_sizes, "n_bytes bigint").collect()
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_text_operators_limit_arrow_batch_size(spark, name):
    session = spark.newSession()
    OPERATORS[name](
        session.sql("SELECT 1L AS doc_id, 'just a few words' AS text, 'en' AS lang")
    )
    sizes = measure_batch_sizes(session)
    assert sum(sizes) > 20_000_000 and max(sizes) < 5 << 20


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    limit_arrow_batch_size(session)
    assert len(measure_batch_sizes(session)) == 1


def memory_kept_after_encoding():
    def generate_batches():
        words = map("".join, product("bcdfghjklm", repeat=6))
        for n in range(25):
            yield pa.record_batch(
                {"doc_id": [n], "text": [" ".join(islice(words, 20_000))]}
            )

    tokenizer_json = Path(queries.tokenizer_file()).read_text("utf-8")
    process = psutil.Process()
    list(
        encoding.cut(
            [pa.record_batch({"doc_id": [0], "text": ["a b"]})], tokenizer_json, 1, 2048
        )
    )
    baseline_rss = process.memory_info().rss
    assert sum(map(len, encoding.cut(generate_batches(), tokenizer_json, 1, 2048))) > 25
    return process.memory_info().rss - baseline_rss


def test_worker_releases_memory_after_encoding_many_distinct_words():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(memory_kept_after_encoding).result() < 15 << 20


@pytest.mark.parametrize("n_remembered", [0, 100, 10_000])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, n_remembered):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_WORDS", n_remembered)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = [generate_text(n % 7, 20 * (n % 4)) for n in range(60)]
    batches = (pa.record_batch({"doc_id": [0], "text": [text]}) for text in texts)
    actual = pa.Table.from_batches(encoding.cut(batches, tokenizer.to_str(), 1, 2048))
    for text, packed_ids in zip(texts, actual["ids"].to_pylist(), strict=True):
        expected_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert packed_ids == b"".join(
            token_id.to_bytes(4, "little") for token_id in expected_ids
        )
