import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelloom.llm import exact_dedup
from pixelloom.llm.exact_dedup import (
    DigestIndex,
    DedupHistory,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from pixelloom.llm.perfect_hash import PerfectHash, digest_rows
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents

# Skewed input: a third of the rows have the same text.
ROWS = [
    (100 + n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(300)
] + EDGE_CASE_ROWS


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = [
        [i for i, other_text in rows if (other_text or "") == (text or "")]
        for _, text in rows
    ]
    keep_ids = [
        max((i for i in group if i is not None), default=None) for group in groups
    ]
    return sorted_rows(
        (row[0], keep_id, len(group), row[0] == keep_id)
        for row, keep_id, group in zip(rows, keep_ids, groups)
    )


def actual_duplicate_groups(spark, rows, history=None) -> list[tuple]:
    groups_df = find_exact_duplicate_groups(documents(spark, rows), history)
    return sorted_rows(groups_df.select("doc_id", "keep_id", "group_size", "kept"))


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_perfect_and_minimal(count):
    digests = digest_rows(
        b"".join(hashlib.sha256(bytes(n)).digest() for n in range(count))
    )
    perfect_hash = PerfectHash.build(digests)
    assert np.array_equal(np.sort(perfect_hash.slots(digests)), np.arange(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 64


def test_keeps_max_doc_id_per_text(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 32)
    assert actual_duplicate_groups(spark, ROWS) == expected_duplicate_groups(ROWS)


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def length_digest(text):
        return F.unhex(F.sha2(F.length(text).cast("string"), 256))

    monkeypatch.setattr(exact_dedup, "_digest", length_digest)
    assert actual_duplicate_groups(spark, ROWS) == expected_duplicate_groups(ROWS)


def test_deduplicates_against_history_and_groups_new_texts_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 4)
    history_rows = [(1, "old"), (2, "old"), (3, "rare"), (4, "withdrawn"), (5, None)]
    DigestIndex.write(documents(spark, history_rows), f"{tmp_path}/index")
    index = DigestIndex.read(spark, f"{tmp_path}/index")
    history = DedupHistory(documents(spark, history_rows).filter("doc_id != 4"), index)
    duplicate_rows = [(10, "old"), (11, "old"), (12, "rare"), (13, "")]
    new_rows = [
        (14, "withdrawn"),
        (15, "new"),
        (16, "new"),
        *((n, str(n)) for n in range(20, 50)),
    ]
    expected_dropped = [
        (10, 2, 2, False),
        (11, 2, 2, False),
        (12, 3, 1, False),
        (13, 5, 1, False),
    ]
    assert actual_duplicate_groups(
        spark, duplicate_rows + new_rows, history
    ) == sorted_rows(expected_dropped + expected_duplicate_groups(new_rows))


def test_keeps_exactly_one_row_per_text(spark):
    corpus = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    expected = sorted_rows(EDGE_CASE_ROWS[n] for n in (1, 2, 3, 6, 7, 8, 9, 13, 14))
    assert sorted_rows(deduped_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert actual_duplicate_groups(spark, []) == []
