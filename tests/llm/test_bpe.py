import json
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pixelloom.errors import InvalidSettingError
from pixelloom.llm import pieces
from pixelloom.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from pixelloom.llm.merge_tree import NO_TOKEN, MergeRules
from pixelloom.llm.pieces import PieceEncoder, read_tokenizer
from pixelloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from pixelloom.sources.tables import small_table
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, random_text

EDGE_CASE_FRAGMENTS = [
    *" \n\u00a0\u3000\u0301\uffffΣİaé.,-<",
    "  ",
    "'s",
    "'LL",
    "12",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map("".join),
    min_size=1,
)


@cache
def loaded(kind: type, name: str):
    return kind(read_tokenizer(name))


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encoder_token_ids(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    codec = loaded(BytePairCodec, name)
    expected = reference_token_ids(codec.tokenizer, texts)
    assert (
        encoder_token_ids(codec, texts)
        == encoder_token_ids(loaded(PieceEncoder, name), texts)
        == expected
    )
    decoded = codec.decode(*codec.encode(pa.array(texts))).to_pylist()
    assert decoded == [
        codec.tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_handles_long_words_and_cache_overflow(monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED_PIECES", 4000)
    codec = loaded(BytePairCodec, WORD_TOKENIZER)
    long_words = ["a" * 20_001, random_text(1, 3000).replace(" ", "")]
    for texts in (long_words, *([random_text(seed, 5000)] for seed in (2, 3, 4, 2, 2))):
        assert encoder_token_ids(codec, texts) == reference_token_ids(
            codec.tokenizer, texts
        )


def test_batch_and_single_word_merges_pick_leftmost_lowest_rank_pair():
    """Some merge rules take priority over the rules that produce their input tokens."""
    ranks = {(3, 0): 0, (0, 0): 1, (1, 3): 2, (0, 1): 3, (3, 3): 4, (2, 4): 5}
    merged_ids = [4, 3, 5, 6, 7, 0]

    def merge_naively(word: list[int]) -> list[int]:
        while matches := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
        ]:
            rank, index = min(matches)
            word = [*word[:index], merged_ids[rank], *word[index + 2 :]]
        return word

    rng = random.Random(0)
    rules = MergeRules(ranks, merged_ids)
    words = [rng.choices([0, 0, 0, 1, 2], k=rng.randrange(34)) for _ in range(600)]
    symbols = np.array(sum(words, []))
    offsets = np.cumsum([0, *map(len, words)])
    rules.merge_words(symbols, offsets)
    for word, (start, stop) in zip(words, pairwise(offsets)):
        assert [s for s in symbols[start:stop] if s != NO_TOKEN] == merge_naively(word)
        assert [s for s in rules.merge_word(word) if s != NO_TOKEN] == merge_naively(
            word
        )


def test_encodes_whole_text_when_splitting_on_spaces_is_unsafe():
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["normalizer"] = {"type": "Prepend", "prepend": "x"}
    encoder = PieceEncoder(json.dumps(spec))
    assert encoder_token_ids(encoder, ["one two three"]) == reference_token_ids(
        encoder.tokenizer, ["one two three"]
    )
    spec["model"]["dropout"] = 0.1
    with pytest.raises(InvalidSettingError, match="dropout"):
        BytePairCodec(json.dumps(spec))


def test_encode_and_decode_handles_edge_case_rows(spark):
    tokenizer = loaded(PieceEncoder, WORD_TOKENIZER).tokenizer
    encoded = reference_token_ids(tokenizer, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, encoded)
    ]
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    assert sorted_rows(
        encode_and_decode(documents(spark, EDGE_CASE_ROWS), tokenizer_json)
    ) == sorted_rows(expected)
    assert sorted_rows(encode_and_decode(documents(spark, []), tokenizer_json)) == []


def test_byte_level_encoding_round_trips(spark):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    encoded_df = encode_documents(documents(spark, EDGE_CASE_ROWS), tokenizer_json)
    invalid_df = small_table(
        spark,
        [(8, None), (9, [64, None, -5, 10**6, 65])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + [
        (8, ""),
        (9, "ab"),
    ]
    assert sorted_rows(
        decode_documents(encoded_df.union(invalid_df), tokenizer_json)
    ) == sorted_rows(expected)
