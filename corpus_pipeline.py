"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All but the last stage
only filter ``docs`` and preserve its schema. In every stage, null text is treated as empty, long
texts are not truncated, nulls in other columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pixelloom.cluster import materialize_parquet
from pixelloom.llm.bpe import encode_and_decode
from pixelloom.llm.decontamination import drop_contaminated
from pixelloom.llm.exact_dedup import drop_exact_duplicates
from pixelloom.llm.pieces import read_tokenizer
from pixelloom.llm.quality import drop_low_quality, fit_quality_model
from pixelloom.llm.queries import WORD_TOKENIZER, table, token_digests, trusted_ids
from pixelloom.llm.simhash_dedup import drop_near_duplicates

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already configures a limit.

    Executors retain the buffers allocated for their largest batch across all later stages.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, 4 << 20)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Identical texts get the same result. If there are no trusted documents, all rows are kept.
    """
    _configure_arrow_batch_size(spark)
    return drop_low_quality(docs, fit_quality_model(docs, trusted_ids(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item, regardless of id. An empty benchmark drops nothing."""
    _configure_arrow_batch_size(spark)
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    _configure_arrow_batch_size(spark)
    encoded = encode_and_decode(docs, read_tokenizer(WORD_TOKENIZER))
    return encoded.select("doc_id", "n_tokens", *token_digests(), "id_bytes")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
