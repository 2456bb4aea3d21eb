"""Test that queries with a reference SQL statement match its results on the sample corpus."""

import duckdb
import pytest

from airledger.llm import queries, statements
from tests.compare import assert_same


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, statements.SUBSTRING_DEDUP),
        (queries.embedding_near_dedup, statements.EMBEDDING_NEAR_DEDUP),
        (queries.minhash_near_dedup, statements.MINHASH_NEAR_DEDUP),
    ],
    ids=["substrings", "embeddings", "shingles"],
)
def test_query_matches_reference_sql(spark, data, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{data['sf0.01']}/{table_name}.parquet"
            ).create_view(table_name)
        assert_same(
            query(spark, data["sf0.01"]), connection.sql(statement).to_arrow_table()
        )
