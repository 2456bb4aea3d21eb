"""Test sequence packing by recovering each document's token IDs from the packed sequences."""

import struct
import zlib
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from itertools import product
from multiprocessing import get_context
from pathlib import Path

import psutil
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import packing, queries
from airledger.llm.kernels import encoding
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'sé語🙂<1.",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    " я",
]


def unpacked(ids):
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def encode_with_eos(tokenizer, text):
    return (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=4, deadline=None)
@given(chance=st.randoms(use_true_random=True))
def test_token_ids_match_reference_tokenizer(name, chance):
    tokenizer = Tokenizer.from_file(
        queries.tokenizer_file().replace(queries.TOKENIZER_FILE, name)
    )
    texts = ["".join(chance.choices(FRAGMENTS, k=n % 20)) for n in range(1500)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    result = pa.Table.from_batches(
        encoding.cut([batch[:1], batch[1:]], tokenizer.to_str(), 1, 2048)
    )
    assert list(map(unpacked, result["ids"].to_pylist())) == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def memory_after_each_task(n_tasks):
    tokenizer_json = Path(queries.tokenizer_file()).read_text(encoding="utf-8")
    text = " ".join(map("".join, product("bcdfghjklm", repeat=4)))
    batch = pa.record_batch({"doc_id": [0], "text": [text]})
    rss_samples = []
    for _ in range(n_tasks):
        list(encoding.cut([batch], tokenizer_json, 1, 2048))
        rss_samples.append(psutil.Process().memory_info().rss)
    return rss_samples


def test_reused_worker_does_not_leak_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_samples = pool.submit(memory_after_each_task, 25).result()
    assert rss_samples[-1] - rss_samples[7] < 20 << 20


def test_pack_chunks_starts_no_python_workers(spark):
    packed_df = packing.pack_chunks(spark.range(1, 9).toDF("length"), 8)
    assert "ExistingRDD" not in get_physical_plan(packed_df)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = (
        [(n, generate_text(n, n)) for n in range(150)]
        + [(150, "a" + " a" * 126)]
        + make_edge_case_rows()
    )
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows), queries.tokenizer_file(), 1, 128
    )
    packed_df = packing.pack_chunks(with_clashing_columns(chunks_df), 128)
    sequences_df = packing.assemble_sequences(packed_df, pad_id=7, max_length=128)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert (
            row.n_tokens <= 128
            and unpacked(row.ids)[row.n_tokens :] == (7,) * n_padding
        )

    def extract_chunk(chunk):
        ids = unpacked(sequences[chunk.sequence_id].ids)[chunk.offset :][: chunk.length]
        return chunk.doc_id, chunk.start, chunk.doc_tokens, ids

    encoded_docs = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert to_multiset(map(extract_chunk, packed_df.collect())) == to_multiset(
        (doc_id, start, len(ids), ids[start : start + 128])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 128)
    )


def test_sample_corpus_has_correct_checksums_and_low_padding(spark, data, tokenizer):
    docs = queries.read_table(spark, data["sf0.001"], "documents").collect()
    encoded_docs = {doc.doc_id: encode_with_eos(tokenizer, doc.text) for doc in docs}
    chunks = queries.sequence_packing(spark, data["sf0.001"]).collect()
    for chunk in chunks:
        ids = encoded_docs[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{chunk.length}I", *ids))
    n_tokens = sum(map(len, encoded_docs.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) * 2048 < 1.02 * n_tokens


def test_splits_documents_just_over_half_the_sequence_length(spark):
    docs = make_documents_df(spark, [(n, " a" * 1099) for n in range(100)])
    chunks = queries.packing_manifest(docs).toPandas()
    assert Counter(chunks.length) == {1024: 100, 76: 100}
    assert chunks.sequence_id.nunique() == 54


@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**6)))
def test_zero_padding_chunk_length_always_exists(histogram):
    assert 1 <= packing.choose_max_chunk_length(histogram, 100, max_padding=0) <= 100


def test_assigns_chunks_to_shortest_pack_first():
    assert packing.plan_patterns({7: 1, 5: 1, 3: 1}, 10) == {
        ((7, 1),): 1,
        ((5, 1), (3, 1)): 1,
    }


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_patterns_cover_histogram_exactly(histogram):
    patterns = packing.plan_patterns(histogram, 64)
    packed_counts = Counter()
    for pattern, n_sequences in patterns.items():
        assert sum(length * n for length, n in pattern) <= 64
        packed_counts.update({length: n * n_sequences for length, n in pattern})
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(table(spark, [(0,), (None,), (9,), (8,)], "length int"), 8)


def test_empty_input(spark):
    assert queries.packing_manifest(make_documents_df(spark, [])).collect() == []
