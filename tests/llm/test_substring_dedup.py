import random

import pytest

from pixelloom.errors import InvalidSettingError
from pixelloom.llm import substring_dedup
from pixelloom.llm.substring_dedup import AnchorConfig, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, plan, words


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Remove repeated passages by brute force, checking every window of every document."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: row[0] or 0):
        tokens, removed_positions = (text or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1) if doc_id is not None else ():
            passage = tuple(tokens[start : start + window_size])
            if passage in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        deduped_text = b" ".join(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            len(removed_positions),
            deduped_text.decode(),
        )
    return sorted_rows(results[row] for row in rows)


def make_overlapping_documents(seed: int, n_documents: int) -> list[tuple]:
    """Generate documents mixing random words, periodic runs and excerpts of a shared source.

    Excerpts start at arbitrary offsets and have lengths around the window size.
    """
    rng = random.Random(seed)
    source = words(seed, 400)

    def make_fragment() -> list[str]:
        start = rng.randrange(350)
        length = rng.choice([8, 18, 19, 20, 21, 33, 50])
        excerpt = source[start : start + length]
        filler = words(rng.random(), rng.randrange(15))
        return rng.choice(
            [excerpt, excerpt, filler, filler, filler[:2] * rng.randrange(25)]
        )

    token_lists = [
        sum((make_fragment() for _ in range(rng.randrange(7))), [])
        for _ in range(n_documents)
    ]
    return [
        (100 + n, rng.choice([" ", "\n", " \t"]).join(tokens))
        for n, tokens in enumerate(token_lists)
    ]


def test_passage_removal_matches_brute_force(spark):
    rows = make_overlapping_documents(1, 300) + EDGE_CASE_ROWS
    result_df = remove_repeated_passages(documents(spark, rows))
    assert sorted_rows(result_df) == reference_substring_dedup(rows, 20)


@pytest.mark.parametrize("anchoring", [AnchorConfig(), AnchorConfig(9, 7, (0, 1, 3))])
def test_result_is_unaffected_by_chunking_and_bucketing(spark, monkeypatch, anchoring):
    monkeypatch.setattr(substring_dedup, "CHUNK_ROWS", 40)
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 9000)
    shared_passage = " ".join(words(77, 23))
    rows = [
        (n, f"{text} {shared_passage}" if n % 3 else text)
        for n, text in make_overlapping_documents(2, 200)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        result = sorted_rows(
            remove_repeated_passages(documents(spark, rows), anchoring)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == reference_substring_dedup(rows, anchoring.window)


def test_texts_are_shuffled_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = remove_repeated_passages(
        session.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange [doc_id" in plan(result_df)


def test_rejects_incomplete_difference_cover():
    with pytest.raises(InvalidSettingError):
        AnchorConfig(20, 13, (0, 1, 2, 3))


def test_empty_input_returns_no_rows(spark):
    assert sorted_rows(remove_repeated_passages(documents(spark, []))) == []
