"""Cached tokenization that encodes each distinct word once.

Most tokenizers never merge across a space followed by a letter, or between a letter and a
punctuation mark. Texts are split into pieces at these boundaries, each distinct piece is encoded
once and cached, and the token ids are reassembled with Arrow.
"""

import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import batched, compress, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh32_intdigest

from pixelloom.errors import MissingInputError

# Token ids are passed as raw bytes of this dtype.
ID_TYPE = np.dtype("<u4")

# A full cache uses about 150 MB per Python worker.
MAX_REMEMBERED_PIECES = 2_000_000
MAX_REMEMBERED_BYTES = 48

# Each tokenizer call encodes a batch of pieces, delimited by an added token.
_PIECES_PER_CALL = 256
_SEPARATOR = "\uffff"
# Latin-letter words, which a byte-level pre-tokenizer never splits, and a rarely merged byte.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_LONE_BYTE = "\x00"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON by path, or by name in ``directory`` (default ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name
    if not path.is_file():
        raise MissingInputError(f"no tokenizer file at {path}")
    return path.read_text(encoding="utf-8")


def pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes text and pre-tokenizes it into words."""
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    return pre_tokenize


def _build_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a byte-pair lookup table: 1 to split before the pair, 2 to split within it, else 0.

    Splits never touch multi-byte whitespace or an added token. A split rule is disabled if it
    changes how any probe string is pre-tokenized.
    """
    split = pre_tokenizer(tokenizer)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    split_table = np.zeros((256, 256), np.uint8)

    def is_safe_split(lefts: list[str], rights: list[str]) -> bool:
        return all(
            split(a + b) == split(a) + split(b) for a, b in product(lefts, rights)
        )

    if any(
        " " in tok.content or tok.lstrip or tok.rstrip or tok.normalized
        for tok in added_tokens
    ):
        return split_table
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    start_bytes = {*letters, *b"0123456789", *range(0xC3, 0xE1), *range(0xE4, 0x100)}
    start_bytes -= {tok.content.encode()[0] for tok in added_tokens}
    punctuation = set('!"#$%&()*+,-./:;?[]\n').difference(
        *(tok.content for tok in added_tokens)
    )
    left_probes = ["a", "A 1", "a.", "a'", "a ", "a  ", "a\n", ".\n\n", "\t"]
    if is_safe_split(left_probes, [" s", " 12", " É"]):
        split_table[ord(" "), list(start_bytes)] = 1
    if is_safe_split(
        ["a", " B", "a's"], [ch + tail for ch in punctuation for tail in ("", "s", " ")]
    ):
        split_table[np.ix_(letters, [ord(ch) for ch in punctuation])] = 2
    return split_table


def _without_word_splitting(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a byte-level tokenizer without regex splitting, or None if token ids could change.

    Plain words joined by a byte that occurs in no merge encode to the same ids as they do alone.
    """
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(model, BPE)
        or not isinstance(splitter, ByteLevel)
    ):
        return None
    needs_split = (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or model.ignore_merges
    )
    if needs_split or model.dropout or splitter.add_prefix_space:
        return None
    if any(
        _PLAIN_WORD.match(tok.content)
        for tok in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    no_regex = Tokenizer(model)
    no_regex.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    [symbol] = pre_tokenizer(no_regex)(_LONE_BYTE)
    return (
        no_regex
        if [tok for tok in no_regex.get_vocab() if symbol in tok] == [symbol]
        else None
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. Offsets are measured in elements of ``data``."""
    offset_buf = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buf, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _encode_joined(tokenizer: Tokenizer, separator: str, pieces: list[str]) -> pa.Array:
    """Return each piece's ids as bytes. ``separator`` must be a single token found in no piece."""
    inputs = (
        [separator.join([*batch, ""])] for batch in batched(pieces, _PIECES_PER_CALL)
    )
    encoded = (
        tokenizer.encode_batch_fast(texts, add_special_tokens=False) for texts in inputs
    )
    ids = np.concatenate(
        [np.empty(0, ID_TYPE), *(np.array(enc.ids, ID_TYPE) for [enc] in encoded)]
    )
    [separator_id] = tokenizer.encode(separator, add_special_tokens=False).ids
    end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(pieces))
    return to_binary_array(ids[ids != separator_id], np.append(0, end_offsets))


class _GrowableBinaryArray:
    """An appendable binary array backed by fixed-size buffers. Index 0 holds an empty value."""

    def __init__(self, max_values: int, max_bytes: int):
        self._bounds = np.zeros(max_values + 1, np.int32)
        self._data = np.empty(max_bytes, np.uint8)
        self.size = 1

    def has_room(self, values: pa.Array) -> bool:
        n_bytes = int(self._bounds[self.size]) + len(flatten_bytes(values)[0])
        return self.size + len(values) < len(self._bounds) and n_bytes <= len(
            self._data
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), start = flatten_bytes(values), self._bounds[self.size]
        self._data[start : start + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = start + offsets
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)


class _PieceCache:
    """An array-backed token id cache, several times smaller than a dict. Cleared when full."""

    def __init__(self, max_pieces: int):
        self._entries = np.zeros(4 * max_pieces, np.int32)
        self._pieces = _GrowableBinaryArray(max_pieces, 20 * max_pieces)
        self._ids = _GrowableBinaryArray(max_pieces, 32 * max_pieces)

    def recall(
        self, pieces: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each piece, calling ``encode`` for cache misses."""
        keys = pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(xxh32_intdigest, keys), np.int64, len(keys)) % len(
            self._entries
        )
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )
        new_ids = encode([piece.decode(errors="replace") for piece in keys[is_miss]])
        order = np.where(
            is_miss, len(keys) - 1 + np.cumsum(is_miss), np.arange(len(keys))
        )
        ids = pa.concat_arrays([self._ids.take(entries), new_ids]).take(order)
        can_cache = (entries == 0) & (
            pc.binary_length(pieces).to_numpy() <= MAX_REMEMBERED_BYTES
        )
        self._learn(slots[can_cache], pieces.filter(can_cache), ids.filter(can_cache))
        return ids

    def _learn(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        if self._pieces.has_room(pieces) and self._ids.has_room(ids):
            self._entries[slots] = self._pieces.size + np.arange(len(slots))
            self._pieces.extend(pieces)
            self._ids.extend(ids)
        else:
            self._entries[:], self._pieces.size, self._ids.size = 0, 1, 1


class PieceEncoder:
    """Encodes texts piece by piece using ``tokenizers``. Subclasses may use another backend."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cuts = _build_split_table(self.tokenizer).ravel()

    @cached_property
    def _memory(self) -> _PieceCache:
        return _PieceCache(MAX_REMEMBERED_PIECES)

    @cached_property
    def _separating(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.tokenizer.to_str())
        tokenizer.add_special_tokens([_SEPARATOR])
        return tokenizer

    @cached_property
    def _direct(self) -> Tokenizer | None:
        return _without_word_splitting(self.tokenizer)

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Return the token ids of each piece as bytes."""
        if self._direct is None:
            return self._split_and_encode(pieces)
        is_word = np.fromiter(
            map(bool, map(_PLAIN_WORD.fullmatch, pieces)), bool, len(pieces)
        )
        word_ids = _encode_joined(
            self._direct, _LONE_BYTE, [*compress(pieces, is_word)]
        )
        other_ids = self._split_and_encode([*compress(pieces, ~is_word)])
        order = (
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([word_ids, other_ids]).take(order)

    def _split_and_encode(self, pieces: list[str]) -> pa.Array:
        if not pieces or _SEPARATOR in "".join(pieces):
            encoded = (
                self.tokenizer.encode(piece, add_special_tokens=False).ids
                for piece in pieces
            )
            return pa.array(
                [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary()
            )
        return _encode_joined(self._separating, _SEPARATOR, pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offsets."""
        data, offsets = flatten_bytes(texts)
        split_codes = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = split_codes == 1
        is_split[1:-1] |= split_codes == 2
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = to_binary_array(data, splits).dictionary_encode()
        piece_ids = self._memory.recall(pieces.dictionary, self.encode_pieces)
        ids, id_offsets = flatten_bytes(piece_ids.take(pieces.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(splits, offsets)] // ID_TYPE.itemsize,
        )
