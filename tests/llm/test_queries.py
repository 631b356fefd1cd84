"""Check the built-in text queries on the sample tables against Python and SQL references."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pixelloom.llm import queries, queries_sql
from pixelloom.llm.pieces import read_tokenizer
from tests.llm.corpus import sorted_rows, documents
from tests.llm.test_secret_scan import reference_secret_spans
from tests.llm.test_simhash_dedup import reference_duplicate_groups


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    return connection


@pytest.fixture(scope="module")
def rows(database) -> list[tuple]:
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.mark.parametrize("name", ["exact_duplicates", "repeated_passages"])
def test_queries_match_reference_sql(spark, sample_dir, database, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    expected = database.sql(getattr(queries_sql, name.upper()))
    assert result_df.columns == expected.columns
    assert sorted_rows(result_df) == sorted_rows(expected.fetchall())


def test_secrets(spark, sample_dir, rows):
    results_by_id = {
        row.doc_id: row for row in queries.secrets(spark, sample_dir).collect()
    }
    for doc_id, text in rows:
        rule_spans = [
            span for span in reference_secret_spans(text, group=0) if span[3] is None
        ]
        formatted_spans = [
            f"{kind}:{start}:{end}" for kind, start, end, _ in rule_spans
        ]
        counts = [
            sum(span[0] == kind for span in rule_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert results_by_id[doc_id][1:5] == (
            *counts,
            sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(results_by_id[doc_id].spans.split(","))
    assert any("entropy" in row.spans for row in results_by_id.values())


def test_assignment_span_includes_key_but_length_check_uses_value(spark, tmp_path):
    # These are fake credentials.
    texts = ["😀 Token = 'abcdef'", "password=short", "secret=" + "a" * 24, None]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (1, 0, "assign:2:17"),
        (0, 0, ""),
        (1, 1, "assign:0:31,hex:7:31"),
        (0, 0, ""),
    ]
    assert sorted_rows(queries.secrets(spark, str(tmp_path))) == [
        (doc_id, n_assign, 0, n_hex, sha256(spans), spans)
        for doc_id, (n_assign, n_hex, spans) in enumerate(expected)
    ]


def test_near_duplicates(spark, sample_dir, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in reference_duplicate_groups(rows)
    ]
    assert sorted_rows(queries.near_duplicates(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_bpe_round_trip(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(np.array(token_ids, "<u4").tobytes()),
                sha256(decoded),
            )
        )
    assert sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_token_stream(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        offset += len(token_ids)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted_rows(queries.token_stream(session, sample_dir)) == sorted_rows(
        expected
    )


def test_benchmark_contamination(spark, sample_dir, rows):
    items = [
        row.text.casefold()
        for row in queries.table(spark, sample_dir, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in rows
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(result_df) == sorted_rows(expected) and any(
        flag for _, flag in expected
    )


def test_shard_assignment(spark, sample_dir, rows):
    assignments = queries.shard_assignment(spark, sample_dir).collect()
    assert len({(row.shard, row.slot) for row in assignments}) == len(rows)
    assert {row.shard for row in assignments} == set(range(24))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        24
    }
