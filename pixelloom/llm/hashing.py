"""Vectorized 64-bit hashing of words and word n-grams."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    hash_bytes = np.ascontiguousarray(hashes, "<u8").view(np.uint8)
    return np.unpackbits(hash_bytes, bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit hashes; the inverse of ``hash_bits``."""
    return np.packbits(bits, bitorder="little").view("<u8")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class Words(NamedTuple):
    """Word hashes for a batch of texts; text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[Sequence[bytes]]) -> "Words":
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64) for words in texts
        ]
        bounds = np.cumsum([0, *map(len, word_hashes)])
        return cls(np.concatenate([np.empty(0, np.uint64), *word_hashes]), bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``length``-word window within a text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def run_hashes(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 1
    ) -> np.ndarray:
        """Compute polynomial hashes of word spans from prefix sums, in constant time per span."""
        base = int(mix(np.array([seed], np.uint64))[0]) & ~7 | 5
        n_words = len(self.hashes)
        sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, base, np.uint64)), out=sums[1:]
        )
        inverses = np.cumprod(np.full(n_words + 1, pow(base, -1, 1 << 64), np.uint64))
        return mix((sums[stops] - sums[starts]) * inverses[starts])
