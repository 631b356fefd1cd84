import pytest

from pixelloom.llm.cli import main
from pixelloom.llm.queries import BYTE_TOKENIZER
from pixelloom.sources.tables import small_table
from tests.llm.corpus import random_text


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """A table usable as document, page or benchmark input. Two of its rows have the same text."""
    path = str(tmp_path_factory.mktemp("cli") / "corpus")
    df = small_table(
        spark,
        [(n, random_text(n % 3, 40)) for n in range(4)],
        "doc_id INT, text STRING",
    )
    extra_columns = [
        "doc_id AS item_id",
        "doc_id AS page_id",
        "'' AS url",
        "text AS html",
    ]
    df.selectExpr("*", *extra_columns).coalesce(1).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("words", "n_rows"),
    [
        ("extract", 4),
        ("secrets", 4),
        ("filter --trusted {corpus}", 4),
        ("near-dedup", 3),
        ("passages", 4),
        ("decontaminate --benchmark {corpus}", 0),
        (f"encode --tokenizer {BYTE_TOKENIZER}", 4),
        ("shard --weights 1 2", 4),
    ],
)
def test_commands_write_expected_row_count(spark, corpus, tmp_path, words, n_rows):
    command, *options = words.format(corpus=corpus).split()
    assert main([command, corpus, f"{tmp_path}/out", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == n_rows


def test_dedup_drops_already_indexed_documents(spark, corpus, tmp_path):
    assert main(["index", corpus, f"{tmp_path}/index"]) == 0
    assert (
        main(
            [
                "dedup",
                corpus,
                f"{tmp_path}/out",
                "--history",
                corpus,
                f"{tmp_path}/index",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 0


def test_pack_requires_existing_tokenizer_file(corpus, tmp_path, capsys):
    command = ["pack", corpus, f"{tmp_path}/out", "--end-id", "2", "--tokenizer"]
    assert main([*command, "absent.json"]) == 1
    assert "no tokenizer file" in capsys.readouterr().err
    assert main([*command, BYTE_TOKENIZER]) == 0
