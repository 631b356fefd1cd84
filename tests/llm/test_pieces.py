"""Check that piecewise encoding matches ``tokenizers``, including when a fast path does not apply."""

import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pixelloom.llm.pieces import PieceEncoder, read_tokenizer
from pixelloom.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import random_text

TEXTS = ["", "a\x00b the\x00 the", "it's gruost", random_text(1, 900)]
TEXTS += [f"the{chr(codepoint)}s {chr(codepoint)}" for codepoint in range(0x300)]


def unchanged(tokenizer: Tokenizer) -> str:
    return tokenizer.to_str()


def with_an_added_word(tokenizer: Tokenizer) -> str:
    tokenizer.add_special_tokens(["ruos"])
    return tokenizer.to_str()


def with_a_merge_of_the_zero_byte(tokenizer: Tokenizer) -> str:
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    config["model"]["vocab"]["eĀ"] = tokenizer.get_vocab_size()
    config["model"]["merges"].insert(0, ["e", "Ā"])
    return json.dumps(config)


@pytest.mark.parametrize(
    "variant", [unchanged, with_an_added_word, with_a_merge_of_the_zero_byte]
)
def test_token_ids_match_full_text_encoding(variant):
    encoder = PieceEncoder(variant(Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))))
    token_ids, offsets = encoder.encode(pa.array(TEXTS))
    expected = encoder.tokenizer.encode_batch(TEXTS, add_special_tokens=False)
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]
