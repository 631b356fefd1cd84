"""Small synthetic corpora for testing the text operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.sources.tables import small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row text_hash salt digest features score trusted kept found fingerprint root cell
place version shard slot size spans ids part start n similarity item_id named_id
_range _word _bits column_0 a.b""".split()
)

_SYLLABLES = "ka lo mi ren ton es ul da é ber vin o sha gru pe ñ il ost".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, random_text(5, 60)),
    (5, random_text(5, 60)),
    (6, random_text(5, 60)),
    (7, random_text(7, 45)),
    (7, random_text(8, 70)),
    (None, random_text(9, 50)),
    (None, random_text(9, 50)),
    (None, random_text(7, 45)),
    (None, None),
    (
        -3,
        "İstanbul ΟΔΟΣ e\u0301 😀\u00a0a b \x00 \x1c 漢字 <|endoftext|> it's  2024\n\n",
    ),
    (2**62, random_text(10, 40_000)),
]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with a null ``lang`` and all ``CONFLICTING_COLUMNS``."""
    df = small_table(spark, rows, "doc_id BIGINT, text STRING").repartition(
        n_partitions
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", F.lit(None).cast("string").alias("lang"), *extra_columns)


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
