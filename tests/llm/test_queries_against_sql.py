import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.quality_verdicts, queries_sql.BASE_QUALITY_COUNTS),
    ],
    ids=["exact_copies", "unigram_scores", "base_quality_counts"],
)
def test_query_matches_reference_sql(spark, small_sample, query, sql):
    documents = pq.read_table(f"{small_sample}/documents.parquet")
    held_out_ids = [
        doc_id
        for doc_id in documents["doc_id"].to_pylist()
        if zlib.crc32(b"%d" % doc_id) % 10 == 0
    ]
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, small_sample).select(expected.column_names), expected)
