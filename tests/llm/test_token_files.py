import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelloom.errors import MissingInputError
from pixelloom.llm.grammar import Grammar
from pixelloom.llm.pieces import read_tokenizer
from pixelloom.llm.queries import BYTE_TOKENIZER
from pixelloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, random_text

REPEATED_TOKEN_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 5), max_size=6), st.integers(1, 90))
)


@settings(deadline=None)
@given(phrases=REPEATED_TOKEN_SEQUENCES, data=st.data())
def test_grammar_round_trips_any_token_range(phrases, data):
    token_ids = np.array(
        sum((phrase * n_repeats for phrase, n_repeats in phrases), []), np.uint32
    )
    grammar = Grammar.compress(token_ids)
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert np.array_equal(grammar.expand(0, len(token_ids)), token_ids)
    assert np.array_equal(grammar.expand(start, stop), token_ids[start:stop])


@pytest.mark.parametrize("n_distinct", [3_000, 70_000])
def test_repeated_sequences_compress_to_nested_rules(n_distinct):
    token_ids = np.tile(
        np.random.default_rng(0).permutation(n_distinct).astype(np.uint32), 6
    )
    grammar = Grammar.compress(token_ids)
    assert len(grammar.sequence) + grammar.rules.size < len(token_ids) / 2
    assert grammar.lengths.max() > 100
    assert np.array_equal(
        grammar.lengths[n_distinct:], grammar.lengths[grammar.rules].sum(axis=1)
    )
    assert np.array_equal(grammar.expand(1234, len(token_ids) - 5), token_ids[1234:-5])


def test_token_files_match_tokenizer_output_in_doc_id_order(spark, tmp_path):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    path = f"{tmp_path}/tokens"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = EDGE_CASE_ROWS + [(1000 - n, random_text(n % 50, 80)) for n in range(200)]
    write_token_files(
        documents(spark, rows), path, tokenizer_json, end_id=2, shard_text_bytes=9000
    )

    results = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for i, t in rows
    ]
    assert sorted_rows(
        (r.doc_id, np.frombuffer(r.id_bytes, "<u4").tolist()) for r in results
    ) == sorted_rows(expected)
    sorted_doc_ids = [None] * 4 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.doc_id for row in results] == sorted_doc_ids
    offsets = np.cumsum([0, *(row.n_tokens for row in results)]).tolist()
    assert [row.start for row in results] == offsets[:-1]
    files = sorted((tmp_path / "tokens" / "shards").glob("*.parquet"))
    shard_doc_ids = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert sum(shard_doc_ids, []) == sorted_doc_ids

    stream = b"".join(row.id_bytes for row in results)
    assert sum(file.stat().st_size for file in files) < len(stream) / 2
    for start, stop in [
        (3000, 20_000),
        (len(stream) // 4 - 3, 10**12),
        (10**12, 10**13),
    ]:
        chunks = read_token_range(spark, path, start, stop).orderBy("start").collect()
        assert (
            b"".join(chunk.id_bytes for chunk in chunks) == stream[4 * start : 4 * stop]
        )


def test_missing_files_raise_and_empty_input_returns_no_rows(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, f"{tmp_path}/tokens")
    write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", read_tokenizer(BYTE_TOKENIZER), 2
    )
    assert sorted_rows(read_token_files(spark, f"{tmp_path}/tokens")) == []
