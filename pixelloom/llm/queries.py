"""Queries that run each text operator with production settings on the tables in a data directory.

Each query is a function of ``(spark, data_dir)``. Results contain digests of texts and token ids so
that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelloom.cluster import register_exit_cleanup, new_scratch_path
from pixelloom.llm import (
    bpe,
    decontamination,
    quality,
    secret_scan,
    sharding,
    token_files,
)
from pixelloom.llm.exact_dedup import find_exact_duplicate_groups
from pixelloom.llm.html_extraction import extract_main_text, fit_block_classifier
from pixelloom.llm.pieces import read_tokenizer
from pixelloom.llm.simhash_dedup import find_near_duplicate_groups
from pixelloom.llm.substring_dedup import remove_repeated_passages
from pixelloom.sources.folders import join_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
N_SHARDS = 24
N_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _is_held_out() -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return fold.eqNullSafe(0)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled high quality, excluding the classifier's held-out evaluation fold."""
    labels = table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches.

    Rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [rule._replace(whole_match=True) for rule in secret_scan.RULES]
    kinds = [rule.kind for rule in rules]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    documents = table(spark, data_dir, "documents")
    return quality.score_quality(documents, trusted_ids(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages seen earlier; return word counts and a digest of the cleaned text."""
    return remove_repeated_passages(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def token_digests() -> list[Column]:
    """Return digest columns for the token ids and decoded text from ``encode_and_decode``."""
    return [
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level vocabulary."""
    documents = table(spark, data_dir, "documents")
    encoded = bpe.encode_and_decode(documents, read_tokenizer(WORD_TOKENIZER))
    return encoded.select("doc_id", "n_tokens", *token_digests())


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to compressed token files and read each document back."""
    documents = table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    token_files.write_token_files(documents, output_dir, tokenizer, END_OF_DOCUMENT)
    register_exit_cleanup(spark, output_dir)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how well they match."""
    documents, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.score_contamination(documents, benchmark)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicate_groups(table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 equal shards, and its shard with 25."""
    weights = sharding.equal_weights(N_SHARDS)
    next_weights = sharding.equal_weights(N_SHARDS + 1)
    return sharding.assign_shards(
        table(spark, data_dir, "documents"), weights, next_weights
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        F.col("next_shard").alias("grown_shard"),
    )
