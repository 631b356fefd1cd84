"""Byte-pair encoding and decoding with a ``tokenizer.json`` file.

The tokenizers library provides the normalizer and pre-tokenizer. Merging (using the segment trees
in ``merge_tree``) and decoding are implemented here and match the library's output.
Each job is a single map step. The vocabulary is broadcast, so executors do not need the file.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import ModelBroadcast
from pixelloom.errors import InvalidSettingError
from pixelloom.llm.documents import as_strings, select_id_and_text, slice_batches
from pixelloom.llm.merge_tree import NO_TOKEN, MergeRules
from pixelloom.llm.pieces import ID_TYPE, PieceEncoder, to_binary_array, pre_tokenizer

_SLICE_BYTES = 2 << 20
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        name for name in _TOKEN_OPTIONS if any(t[name] for t in config["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise InvalidSettingError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Return the byte-level alphabet: printable Latin-1 as is, other bytes starting at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


class BytePairCodec(PieceEncoder):
    """Encodes and decodes Arrow string arrays using a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(self.tokenizer.to_str())
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._rules = MergeRules(
            {
                (vocabulary[a], vocabulary[b]): rank
                for rank, (a, b) in enumerate(merges)
            },
            [vocabulary[a + b] for a, b in merges],
        )
        suffix = config["model"]["end_of_word_suffix"] or ""
        self._inner_ids, self._last_ids = (
            _character_ids(vocabulary, end) for end in ("", suffix)
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_level = config["decoder"] is not None
        self._tokens = _token_bytes(vocabulary | self._added, self._byte_level)

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Encode pieces, leaving added tokens unmerged and dropping out-of-vocab characters."""
        pre_tokenize = pre_tokenizer(self.tokenizer)
        words = []
        added_ids = {}
        word_offsets = [0]
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                elif part:
                    words += pre_tokenize(part)
            word_offsets.append(len(words))
        offsets = np.cumsum([0, *map(len, words)])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        word_ends = offsets[offsets > 0] - 1
        symbols[word_ends] = self._last_ids.take(code_points[word_ends], mode="clip")
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        symbols, offsets = _filter_ids(symbols != NO_TOKEN, symbols, offsets)
        self._rules.merge_words(symbols, offsets)
        return to_binary_array(
            *_filter_ids(
                symbols != NO_TOKEN, symbols.astype(ID_TYPE), offsets[word_offsets]
            )
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to text, skipping unknown ids. Without a decoder, join tokens with spaces."""
        tokens = self._tokens.take(
            np.minimum(ids.astype(np.uint32), len(self._tokens) - 1)
        )
        if tokens.null_count:
            _, offsets = _filter_ids(
                tokens.is_valid().to_numpy(zero_copy_only=False), ids, offsets
            )
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
        if self._byte_level:
            return pa.array(as_strings(pc.binary_join(token_lists, b"")), pa.string())
        return pc.binary_join(token_lists, b" ").view(pa.string())


def _filter_ids(
    mask: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ids[mask], np.append(0, np.cumsum(mask))[offsets]


def _character_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the id of the character plus ``suffix``; last entry is ``NO_TOKEN``."""
    code_point_to_id = {
        ord(token[0]): id_
        for token, id_ in vocabulary.items()
        if token and token[1:] == suffix
    }
    ids = np.full(max(code_point_to_id, default=0) + 2, NO_TOKEN)
    ids[list(code_point_to_id)] = list(code_point_to_id.values())
    return ids


def _token_bytes(vocabulary: dict[str, int], byte_level: bool) -> pa.Array:
    """Build a lookup table from token id to decoded bytes; the last entry is null."""
    char_to_byte = _unicode_to_bytes()
    tokens = [None] * (max(vocabulary.values()) + 2)
    for token, id_ in vocabulary.items():
        is_mapped = byte_level and all(char in char_to_byte for char in token)
        tokens[id_] = (
            bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
        )
    return pa.array(tokens, pa.binary())


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each row as ``doc_id`` and token ``ids``, without adding tokens or truncating.

    Null and empty texts produce empty arrays. Rows are encoded independently, so null ``doc_id``
    values and duplicates are preserved. Other columns are ignored; empty input yields empty output.
    """
    codec = ModelBroadcast(documents.sparkSession, BytePairCodec(tokenizer_json))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            ids, offsets = codec.cached().encode(batch["text"])
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})

    return select_id_and_text(documents).mapInArrow(
        encode, "doc_id BIGINT, ids ARRAY<INT>"
    )


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row to ``doc_id, text``, including special tokens.

    A null array decodes to an empty string, and null or unknown ids are skipped.
    """
    codec = ModelBroadcast(encoded.sparkSession, BytePairCodec(tokenizer_json))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(NO_TOKEN).to_numpy()
            offsets = np.append(
                0, np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())
            )
            texts = codec.cached().decode(ids, offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return df.mapInArrow(decode, "doc_id BIGINT, text STRING")


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id, n_tokens, id_bytes, decoded``.

    ``id_bytes`` holds the ids as little-endian unsigned 32-bit integers, ready for a data loader.
    Nulls, empty texts and duplicates are handled as in ``encode_documents``.
    """
    codec = ModelBroadcast(documents.sparkSession, BytePairCodec(tokenizer_json))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            ids, offsets = codec.cached().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "id_bytes": to_binary_array(ids, offsets),
                    "decoded": codec.cached().decode(ids, offsets),
                }
            )

    schema = "doc_id BIGINT, n_tokens BIGINT, id_bytes BINARY, decoded STRING"
    return select_id_and_text(documents).mapInArrow(round_trip, schema)
