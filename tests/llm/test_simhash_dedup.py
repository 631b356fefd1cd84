import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from pixelloom.llm import simhash_dedup
from pixelloom.llm.components import connected_components
from pixelloom.llm.simhash_dedup import drop_near_duplicates, find_near_duplicate_groups
from pixelloom.sources.tables import small_table
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, words


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id, group_size)`` rows by comparing all pairs."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    return sorted_rows(
        (doc_id, fp, min((i for i in group if i is not None), default=None), len(group))
        for (doc_id, _), fp, group in zip(rows, fingerprints, groups)
    )


def make_near_duplicate_chains(n_chains: int, chain_length: int) -> list[tuple]:
    """Generate long chains of near duplicates, each differing from the previous by one word."""
    rng, texts = random.Random(0), []
    for chain_idx in range(n_chains):
        tokens = words(100 + chain_idx, 300)
        for _ in range(chain_length):
            tokens[rng.randrange(len(tokens))] = f"Edit{rng.random()}"
            texts.append(" ".join(tokens))
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def collect_duplicate_groups(spark, rows, **options) -> list[tuple]:
    results = find_near_duplicate_groups(documents(spark, rows), **options).collect()
    return sorted_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.group_size) for r in results
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_chains(6, 40) + EDGE_CASE_ROWS
    expected = reference_duplicate_groups(rows)
    assert collect_duplicate_groups(spark, rows) == expected
    assert max(size for *_, size in expected) >= 10


def test_splitting_oversized_cells_preserves_near_duplicate_pairs(spark):
    rng = random.Random(3)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), 9)) for _ in range(300)
    }
    fingerprints |= {
        fp ^ sum(1 << bit for bit in rng.sample(range(63), 4)) for fp in fingerprints
    }
    fingerprints_df = small_table(
        spark, [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    assignments = simhash_dedup._cells(
        fingerprints_df, max_bits=4, max_cell_rows=20
    ).collect()
    assert max(Counter(cell for cell, _ in assignments).values()) <= 20
    cells_by_fp = {fp: set() for fp in fingerprints}
    for cell, fp in assignments:
        cells_by_fp[fp].add(cell)
    assert max(map(len, cells_by_fp.values())) > 5
    assert all(
        cells_by_fp[a] & cells_by_fp[b]
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    )


def test_pivot_filter_prunes_distant_pairs_without_false_negatives():
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    fingerprints += [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for fp in fingerprints
    ]
    pivot_distances = simhash_dedup.compute_pivot_distances(
        np.array(fingerprints, np.uint64)
    )
    batches = simhash_dedup.find_candidate_pairs(
        pivot_distances, np.zeros(len(fingerprints), int), 4
    )
    candidate_pairs = {
        frozenset(pair) for left, right in batches for pair in zip(left, right)
    }
    assert candidate_pairs >= {frozenset((n, n + 400)) for n in range(400)}
    assert len(candidate_pairs) < 420


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(-50, 50), 24)
    edges = [*zip(path, path[1:]), *((5000, n) for n in range(1000, 1300)), (70, 70)]
    roots = dict(
        connected_components(small_table(spark, edges, "a BIGINT, b BIGINT")).collect()
    )
    expected = {node: min(path) for node in path} | dict.fromkeys(
        [5000, *range(1000, 1300)], 1000
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_keeps_exactly_one_row_per_group(spark):
    corpus = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert sorted_rows(deduped_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_ROWS[n] for n in (0, 3, 4, 7, 8, 9, 13, 14)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []
