import corpus_pipeline
from pixelloom.cluster import materialize_parquet
from pixelloom.sources.tables import small_table
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, random_text

BENCHMARK_ITEM = random_text(999, 30)
CLEAN_ROWS = [(100 + n, random_text(100 + n, 60 + 12 * n)) for n in range(150)]


def write_corpus_tables(spark, data_dir, rows, trusted) -> str:
    labels = [(doc_id, 1) for doc_id, _ in trusted] + [(None, 1), (4, None)]
    tables = {
        "documents": documents(spark, rows),
        "labels": small_table(spark, labels, "doc_id BIGINT, quality INT"),
        "benchmark": small_table(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    # Synthetic rows: low-quality text, an exact duplicate, a near duplicate and a benchmark leak.
    low_quality_rows = [(n, f"BUY NOW!!! {n} $$$ " * 40) for n in range(20)]
    injected_rows = [
        (50, CLEAN_ROWS[0][1]),
        (900, CLEAN_ROWS[90][1].capitalize()),
        (901, f"{random_text(901, 300)} {BENCHMARK_ITEM}"),
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path, CLEAN_ROWS + low_quality_rows + injected_rows, CLEAN_ROWS
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(20)), {50}, {900}, {901}]
    ):
        filtered_df = materialize_parquet(stage(spark, docs_df, data_dir), "stage")
        assert filtered_df.schema == docs_df.schema
        assert sorted_rows(filtered_df) == sorted_rows(
            row for row in docs_df.collect() if row.doc_id not in dropped_ids
        )
        docs_df = filtered_df
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted_rows(
        tokens_df.filter("n_tokens > 0").select("doc_id")
    ) == sorted_rows(row[:1] for row in CLEAN_ROWS)


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, EDGE_CASE_ROWS, trusted=[])
    )
    assert sorted_rows(tokens_df.select("doc_id")) == sorted_rows(
        (i,) for i in (2, 4, 6, 7, 7, None, -3, 2**62)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        sorted_rows(
            corpus_pipeline.run(
                spark, write_corpus_tables(spark, tmp_path, [], trusted=[])
            )
        )
        == []
    )
