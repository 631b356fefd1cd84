"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many
pairs at once; when two overlap, the more frequent takes priority, as in sequential Re-Pair.
"""

from typing import NamedTuple

import numpy as np

# A rule takes three integers to store, and each use saves one.
MIN_PAIR_COUNT = 4
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.01
# Sampling interval, in symbols, for the stored uncompressed offsets.
SAMPLE_EVERY = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return distinct pairs with at least ``MIN_PAIR_COUNT`` occurrences, most frequent last."""
    sorted_pairs = np.sort(pairs)
    run_starts = np.append(0, np.flatnonzero(sorted_pairs[1:] != sorted_pairs[:-1]) + 1)
    counts = np.diff(run_starts, append=len(pairs))
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    return sorted_pairs[run_starts[frequent[np.argsort(counts[frequent], stable=True)]]]


def _ranks(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in ``frequent``, or 0 if not found.

    Uses a hash table without probing: on a collision, the less frequent pair is deferred to a
    later pass.
    """
    bits = len(frequent).bit_length() + 3
    table = np.zeros(1 << bits, np.int32)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)

    np.maximum.at(
        table, hash_to_slots(frequent), np.arange(1, len(frequent) + 1, dtype=np.int32)
    )
    ranks = table.take(hash_to_slots(pairs))
    ranks *= np.append(frequent[:1], frequent).take(ranks) == pairs
    return ranks


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass; return the shortened sequence and new rules, numbered from ``n_symbols``."""
    pairs = sequence[:-1].astype(np.uint32 if n_symbols <= 1 << 16 else np.uint64)
    pairs *= n_symbols
    pairs += sequence[1:]
    frequent = _frequent_pairs(pairs)
    if not len(frequent):
        return sequence, np.empty((0, 2), np.int64)
    ranks = _ranks(pairs, frequent)
    # All ranks are equal in a run of one symbol, so break ties by selecting every second pair.
    priorities = np.ones(len(pairs) + 2, np.int32)
    np.multiply(ranks, 2, out=priorities[1:-1])
    priorities[1:-1:2] += 1
    positions = np.flatnonzero(
        priorities[1:-1] > np.maximum(np.maximum(priorities[:-2], priorities[2:]), 1)
    )
    pair_indices = ranks.take(positions) - 1
    is_used = np.bincount(pair_indices, minlength=len(frequent)) >= MIN_PAIR_COUNT
    selected = np.flatnonzero(is_used.take(pair_indices))
    positions = positions.take(selected)
    pair_indices = pair_indices.take(selected)
    sequence[positions] = (
        (n_symbols - 1 + np.cumsum(is_used)).astype(np.uint32).take(pair_indices)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    rules = np.column_stack(np.divmod(frequent[is_used].astype(np.int64), n_symbols))
    return sequence.compress(keep_mask), rules


class Grammar(NamedTuple):
    """Re-Pair grammar: symbols below ``len(alphabet)`` are terminals; the rest expand to pairs."""

    alphabet: np.ndarray
    rules: np.ndarray
    # Number of token ids each symbol expands to.
    lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        is_present = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
        rules = [np.empty((0, 2), np.int64)]
        lengths = np.ones(len(alphabet), np.int64)
        while (prev_length := len(sequence)) > MIN_PAIR_COUNT:
            sequence, new_rules = _replace_pairs(sequence, len(lengths))
            rules.append(new_rules)
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if prev_length - len(sequence) < MIN_GAIN * prev_length:
                break
        sizes = lengths.take(sequence)
        samples = (np.cumsum(sizes) - sizes)[::SAMPLE_EVERY]
        return cls(alphabet, np.concatenate(rules), lengths, sequence, samples)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, which must lie within the shard.

        Sampled offsets and expansion lengths locate the symbols that cover the range. Only those
        are expanded, level by level, writing each child directly to its output offset.
        """
        if start >= stop:
            return self.alphabet[:0]
        first, last = np.searchsorted(self.samples, [start, stop - 1], "right")
        symbols = self.sequence[(first - 1) * SAMPLE_EVERY : last * SAMPLE_EVERY]
        bounds = np.append(0, np.cumsum(self.lengths.take(symbols), dtype=np.int64))
        bounds += int(self.samples[first - 1])
        first, last = np.searchsorted(bounds, [start, stop - 1], "right")
        base_offset = bounds[first - 1]
        symbols = symbols[first - 1 : last]
        offsets = bounds[first - 1 : last] - base_offset
        expanded = np.empty(bounds[last] - base_offset, np.uint32)
        expanded[offsets] = symbols
        while len(nonterminals := np.flatnonzero(symbols >= len(self.alphabet))):
            rule_indices = symbols.take(nonterminals).astype(np.int64) - len(
                self.alphabet
            )
            (left, right), offsets = self.rules.take(
                rule_indices, axis=0
            ).T, offsets.take(nonterminals)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])
            expanded[offsets] = symbols
        return self.alphabet.take(expanded[start - base_offset : stop - base_offset])
