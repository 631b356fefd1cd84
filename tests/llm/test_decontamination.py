import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pixelloom.llm import decontamination
from pixelloom.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchConfig,
    score_contamination,
    drop_contaminated,
    find_benchmark_overlaps,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, random_text, words

TEMPLATE = "Answer the following question with one of the given choices"
BENCHMARK_ITEMS = [
    random_text(200 + n, length) for n, length in enumerate([5, 12, 12, 30, 60, 90])
]
BENCHMARK_ITEMS += [f"{TEMPLATE}: {random_text(300 + n, 14)}" for n in range(4)]


def benchmark(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def make_contaminated_texts(count: int) -> list[str]:
    """Generate texts with a full, truncated or edited benchmark item at the start, middle or end."""
    rng, texts = random.Random(0), []
    for n in range(count):
        item = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            item[rng.randrange(len(item))] = "changed"
        prefix, suffix = (
            words(base_seed * n, rng.choice([0, 3, 150])) for base_seed in (1000, 1001)
        )
        texts.append(" ".join(prefix + item[rng.choice([0, 0, 1, 8]) :] + suffix))
    return texts


def brute_force_overlaps(
    texts: list[str], index: BenchmarkIndex, config: MatchConfig
) -> list[tuple]:
    """Compare every window with every benchmark item by word shingles and by fingerprint."""

    def count_shingles(tokens: list[str]) -> Counter:
        return Counter(zip(*(tokens[offset:] for offset in range(5))))

    def fingerprint(tokens: list[str]) -> int:
        return int(
            index.fingerprint(decontamination._shingles([" ".join(tokens)], 5)[0])
        )

    def total_weight(shingles: Counter) -> int:
        return sum(
            n * math.ceil(16 / math.log2(1 + max(1, item_freq[s])))
            for s, n in shingles.items()
        )

    items = [re.findall(r"\w+", item.lower()) for item in BENCHMARK_ITEMS]
    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    best_matches = {}
    for row_idx, tokens in enumerate(
        re.findall(r"\w+", text.lower()) for text in texts
    ):
        for item_idx, (item, item_shingles) in enumerate(
            zip(items, map(count_shingles, items))
        ):
            for start in range(max(1, len(tokens) - len(item) + 1)):
                shingles = count_shingles(window := tokens[start : start + len(item)])
                similarity = (
                    overlap := total_weight(shingles & item_shingles)
                ) and overlap / total_weight(shingles | item_shingles)
                is_best = similarity > best_matches.get((row_idx, item_idx), [0])[-1]
                if is_best and similarity >= config.min_similarity:
                    if (
                        fingerprint(window) ^ fingerprint(item)
                    ).bit_count() <= config.max_bits:
                        best_matches[row_idx, item_idx] = (
                            row_idx,
                            item_idx,
                            start,
                            start + len(window),
                            similarity,
                        )
    return sorted(best_matches.values())


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(5, 0.5, 19, 10)])
def test_overlaps_match_brute_force(matching, monkeypatch):
    monkeypatch.setattr(decontamination, "_STARTS_AT_ONCE", 100)
    texts = make_contaminated_texts(60)
    index = BenchmarkIndex(BENCHMARK_ITEMS, matching)
    expected = brute_force_overlaps(texts, index, matching)
    assert sorted(index.overlaps(texts)) == expected
    assert (
        10 < len(expected) < len(texts)
        and min(overlap[-1] for overlap in expected) < 0.9
    )


@pytest.mark.parametrize(("max_bits", "n_blocks"), [(0, 4), (3, 4), (15, 8), (17, 6)])
def test_hamming_index_finds_all_fingerprints_within_radius(max_bits, n_blocks):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    bit_flips = (rng.sample(range(64), max_bits + n % 2) for n in range(500))
    queries = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), max_bits, n_blocks)
    assert index.search(np.array(queries, np.uint64)) == {
        (i, j)
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(fingerprints)
        if (query ^ fingerprint).bit_count() <= max_bits
    }


def test_finds_overlaps_across_benchmark_partitions(spark):
    rows = [
        (n, f"{random_text(n, 7)} {item} more")
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    benchmark_df = benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark_df, part_bytes=1500
    )
    expected = [
        (n, n, 7, 7 + len(item.split()), 1.0) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert sorted_rows(overlaps_df.drop("text_hash")) == expected


def test_similarity_is_unaffected_by_partitioning_and_duplicate_items(spark):
    texts = [f"{item.rpartition(' ')[0]} changed" for item in BENCHMARK_ITEMS]
    expected = brute_force_overlaps(
        texts, BenchmarkIndex(BENCHMARK_ITEMS, MatchConfig()), MatchConfig()
    )
    benchmark_df = benchmark(
        spark, [*enumerate(BENCHMARK_ITEMS)] + [(3, BENCHMARK_ITEMS[3])] * 8
    )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [*enumerate(texts)]), benchmark_df, part_bytes=1500
    )
    assert sorted_rows(overlaps_df.drop("text_hash")) == expected
    assert len(expected) > 5 and all(similarity < 1 for *_, similarity in expected)


def test_handles_edge_case_rows(spark):
    uppercased = f"SEE «{BENCHMARK_ITEMS[3].upper().replace(' ', ',\n')}»!"
    contaminated_rows = [
        (20, uppercased),
        (20, uppercased),
        (None, BENCHMARK_ITEMS[1]),
        (7, f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (21, f"{TEMPLATE} {random_text(21, 30)}")]
    corpus = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS[2:]),
            (0, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[1]),
            (50, None),
            (51, "one"),
        ],
    )
    expected_flagged = [
        (doc_id, True, 1 + (doc_id == 7), 1.0) for doc_id, _ in contaminated_rows
    ]
    assert sorted_rows(score_contamination(corpus, benchmark_df)) == sorted_rows(
        expected_flagged + [(i, False, 0, 0.0) for i, _ in clean_rows]
    )
    clean_df = drop_contaminated(corpus, benchmark_df)
    assert clean_df.columns == corpus.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        sorted_rows(
            score_contamination(
                documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEMS[3])])
            )
        )
        == []
    )
    scores_df = score_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[3])]), benchmark(spark, [])
    )
    assert sorted_rows(scores_df) == [(1, False, 0, 0.0)]
