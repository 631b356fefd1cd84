"""A minimal perfect hash function for one bucket of 32-byte digests (Limasset et al., 2017).

Each level is a bit array. Digests that hash without a collision set their bit; colliding digests
move on to the next level. A digest's slot is the rank of its bit (the number of set bits before
it), so n digests map to slots 0 to n - 1 using just over three bits each.
"""

from typing import NamedTuple

import numpy as np

from pixelloom.llm.hashing import mix

DIGEST_BYTES = 32


def digest_rows(digests: bytes) -> np.ndarray:
    """View concatenated digests as rows of four 64-bit words."""
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_BYTES // 8)


def _hash_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix(np.full(len(digests), level + 1, np.uint64))
    for word in digests.T:
        hashes = mix(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash, stored as level sizes in bits and the concatenated bit arrays."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, distinct_digests: np.ndarray) -> "PerfectHash":
        levels, remaining = [], distinct_digests
        while len(remaining):
            size = 2 * len(remaining) + 8
            positions = _hash_positions(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        bits = np.packbits(np.concatenate([np.empty(0, bool), *levels]))
        return cls([len(level) for level in levels], bits.tobytes())

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each member's unique slot. Non-members map to -1 or an arbitrary member's slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(digests), -1)
        remaining = np.arange(len(digests))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(digests[remaining], level, size)
            is_hit = bits[positions]
            slots[remaining[is_hit]] = ranks[positions[is_hit]]
            remaining = remaining[~is_hit]
            offset = offset + size
        return slots
