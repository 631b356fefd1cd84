"""Command line: ``python -m pixelloom.llm <command> <input> <output>``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelloom.errors import PixelloomError
from pixelloom.llm import html_extraction, quality, sharding, simhash_dedup
from pixelloom.llm.bpe import encode_documents
from pixelloom.llm.decontamination import drop_contaminated
from pixelloom.llm.exact_dedup import DigestIndex, DedupHistory, drop_exact_duplicates
from pixelloom.llm.pieces import read_tokenizer
from pixelloom.llm.secret_scan import scan_secrets
from pixelloom.llm.substring_dedup import remove_repeated_passages
from pixelloom.llm.token_files import write_token_files

_OPTIONS = {
    "trusted": {
        "required": True,
        "help": "Parquet table with the doc_id of good documents",
    },
    "threshold": {
        "type": float,
        "default": quality.THRESHOLD,
        "help": "lowest score that stays",
    },
    "history": {
        "nargs": 2,
        "metavar": ("DOCUMENTS", "INDEX"),
        "help": "what was accepted before",
    },
    "max-bits": {
        "type": int,
        "default": simhash_dedup.MAX_HAMMING_DISTANCE,
        "help": "radius of a link",
    },
    "benchmark": {"required": True, "help": "Parquet table of item_id and text"},
    "tokenizer": {
        "required": True,
        "help": "tokenizer file, or its name in $TOKENIZER_DIR",
    },
    "end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    },
    "weights": {
        "type": float,
        "nargs": "+",
        "required": True,
        "help": "one for each shard",
    },
}


def _extract_text(pages: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Extract the main text of pages."""
    return html_extraction.extract_main_text(
        pages, html_extraction.fit_block_classifier(pages)
    )


def _scan_secrets(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """List the spans of secrets in each document."""
    return scan_secrets(documents)


def _filter_quality(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Keep the documents that look like the trusted ones."""
    model = quality.fit_quality_model(
        documents, documents.sparkSession.read.parquet(given.trusted)
    )
    print(f"About {model.prior:.1%} of the distinct texts are good")
    return quality.drop_low_quality(documents, model, given.threshold)


def _build_index(documents: DataFrame, given: argparse.Namespace) -> None:
    """Index accepted documents, so that later batches can be deduplicated against them."""
    DigestIndex.write(documents, given.output)


def _dedup(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Keep one document of each text that the history, if any, does not hold."""
    if given.history is None:
        return drop_exact_duplicates(documents)
    spark, (history_path, index_path) = documents.sparkSession, given.history
    history = DedupHistory(
        spark.read.parquet(history_path), DigestIndex.read(spark, index_path)
    )
    return drop_exact_duplicates(documents, history)


def _near_dedup(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(documents, max_bits=given.max_bits)


def _dedup_passages(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Remove the passages that occur earlier in the corpus."""
    return remove_repeated_passages(documents)


def _decontaminate(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return drop_contaminated(
        documents, documents.sparkSession.read.parquet(given.benchmark)
    )


def _encode(documents: DataFrame, given: argparse.Namespace) -> DataFrame:
    """Give each document's token ids."""
    return encode_documents(documents, read_tokenizer(given.tokenizer))


def _pack(documents: DataFrame, given: argparse.Namespace) -> None:
    """Write the corpus as compressed token files."""
    write_token_files(
        documents, given.output, read_tokenizer(given.tokenizer), given.end_id
    )


def _shard(documents: DataFrame, given: argparse.Namespace) -> None:
    """Write the documents into weighted shards."""
    sharding.write_shards(documents, given.output, dict(enumerate(given.weights)))


_COMMANDS = {
    "extract": (_extract_text, ""),
    "secrets": (_scan_secrets, ""),
    "filter": (_filter_quality, "trusted threshold"),
    "index": (_build_index, ""),
    "dedup": (_dedup, "history"),
    "near-dedup": (_near_dedup, "max-bits"),
    "passages": (_dedup_passages, ""),
    "decontaminate": (_decontaminate, "benchmark"),
    "encode": (_encode, "tokenizer"),
    "pack": (_pack, "tokenizer end-id"),
    "shard": (_shard, "weights"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelloom.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in _COMMANDS.items():
        help_text = inspect.getdoc(action)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Master, memory and ``spark.checkpoint.dir`` come from Spark's settings."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("pixelloom.llm").getOrCreate()
    try:
        if (result := args.action(spark.read.parquet(args.input), args)) is not None:
            result.write.parquet(args.output)
    except PixelloomError as error:
        print(f"pixelloom.llm: {error}", file=sys.stderr)
        return 1
    return 0
