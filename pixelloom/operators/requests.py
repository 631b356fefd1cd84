"""Batch prediction requests, each specifying a folder of saved examples, a model and an image.

Both sides of the join are skewed: one folder can hold much of the saved data, and many requests
have the same arguments. Rows in each folder are therefore numbered in range buckets, each distinct
(image, model) pair is scored once, and the narrow results are joined back to the requests with a
lookup that handles hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.cluster import materialize, run_concurrently, materialize_parquet
from pixelloom.functions.image_numbers import image_index, is_integer
from pixelloom.network import Network
from pixelloom.operators.joins import join_sparse, skew_safe_lookup
from pixelloom.operators.ordering import number_rows
from pixelloom.operators.scoring import map_model_groups, score_with_named
from pixelloom.schemas import OK, SAVED_KEY, SCALED_FEATURES

ARGUMENTS = ["data_path", "model_file", "image_number"]
VERDICTS = (
    "data_path STRING, image_index BIGINT, model_file STRING, pos BIGINT, label INT,"
    " prediction INT, confidence DOUBLE"
)
_IMAGE = ["data_path", "image_index"]
_QUESTION = [*_IMAGE, "model_file"]


@dataclass(frozen=True)
class SavedFolders:
    """Saved examples from multiple folders, with narrow index tables for image lookups."""

    examples: DataFrame
    sizes: DataFrame
    positions: DataFrame

    @classmethod
    def index(
        cls,
        saved_examples: DataFrame,
        persist: Callable[[DataFrame, str], DataFrame] = lambda df, name: materialize(
            df
        ),
    ) -> "SavedFolders":
        """Build both index tables; ``persist`` stores each one by name and reads it back."""
        keys = saved_examples.select(SAVED_KEY)
        sizes, positions = run_concurrently(
            keys.sparkSession,
            lambda: persist(
                keys.groupBy("data_path").agg(F.count("*").alias("folder_size")),
                "sizes",
            ),
            lambda: persist(
                number_rows(keys, ["data_path"], "pos", "image_index"), "positions"
            ),
        )
        return cls(saved_examples, sizes, positions)

    def resolve(self, runs: DataFrame) -> DataFrame:
        """Add ``image_index`` and ``status``: no_data, bad_number, out_of_range or ok."""
        image_number = F.col("image_number")
        folder_size = F.col("folder_size")
        status = (
            F.when(folder_size.isNull(), "no_data")
            .when(F.col("image_index").isNotNull(), OK)
            .when(is_integer(image_number), "out_of_range")
            .otherwise("bad_number")
        )
        return (
            skew_safe_lookup(runs, self.sizes, ["data_path"], spread_by="run_id")
            .withColumn("image_index", image_index(image_number, folder_size))
            .withColumn("status", status)
            .drop("folder_size")
        )

    def fetch(self, image_keys: DataFrame) -> DataFrame:
        """Join each (folder, image index) row to its example without shuffling other images."""
        lookup_df = materialize_parquet(
            image_keys.join(self.positions, _IMAGE), "wanted-images"
        )
        return join_sparse(self.examples, lookup_df, SAVED_KEY, "inner")

    def verdicts(
        self, scoring_inputs: DataFrame, networks: Mapping[str, Network]
    ) -> DataFrame:
        """Score each ``distinct_scoring_inputs`` row once; the output schema is ``VERDICTS``."""
        images = self.fetch(scoring_inputs)

        def score_group(group: dict[str, Network]) -> DataFrame:
            group_images = images.filter(F.col("model_file").isin(list(group)))
            return score_with_named(group_images, group, SCALED_FEATURES)

        scored = map_model_groups(networks, score_group)
        return scored.select(*_QUESTION, "pos", "label", "prediction", "confidence")


def deduplicate_runs(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests by ``run_id``, keeping the arguments and any additional ``columns``."""
    return requests.select("run_id", *ARGUMENTS, *columns).dropDuplicates(["run_id"])


def fetch_examples(
    runs: DataFrame, saved_examples: DataFrame, **values: Column
) -> DataFrame:
    """Add ``status``, and for ``ok`` runs the saved row's ``pos``, ``label`` and ``values``."""
    folders = SavedFolders.index(saved_examples)
    resolved = materialize(folders.resolve(runs))
    aliased_cols = [expr.alias(name) for name, expr in values.items()]
    fetched = folders.fetch(resolved.select(_IMAGE).distinct())
    lookup_df = materialize(fetched.select(*_IMAGE, "pos", "label", *aliased_cols))
    return skew_safe_lookup(resolved, lookup_df, _IMAGE, spread_by="run_id")


def score_requests(
    runs: DataFrame, saved_examples: DataFrame, networks: Mapping[str, Network]
) -> DataFrame:
    """Add ``status``, and for ``ok`` runs ``pos``, ``label``, ``prediction`` and ``confidence``."""
    folders = SavedFolders.index(saved_examples)
    resolved = materialize(validate_models(folders.resolve(runs), list(networks)))
    return join_predictions(
        resolved,
        materialize(folders.verdicts(distinct_scoring_inputs(resolved), networks)),
    )


def validate_models(resolved: DataFrame, model_files: Sequence[str]) -> DataFrame:
    """Set ``status`` to ``no_model`` for unknown models, overriding any other error status."""
    is_known = F.col("model_file").isin(list(model_files))
    return resolved.withColumn(
        "status", F.when(is_known, F.col("status")).otherwise("no_model")
    )


def distinct_scoring_inputs(resolved: DataFrame) -> DataFrame:
    """Return the distinct (image, model) pairs requested by valid runs."""
    return resolved.filter(F.col("status") == OK).select(_QUESTION).distinct()


def join_predictions(resolved: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join predictions to runs on image and model; invalid runs get nulls."""
    return skew_safe_lookup(resolved, predictions, _QUESTION, spread_by="run_id")


def summarize_experiments(scored_runs: DataFrame) -> DataFrame:
    """Compute total, scored and correct run counts and mean confidence per raw experiment name."""
    return scored_runs.groupBy("experiment").agg(
        F.count("*").alias("n_runs"),
        F.count_if(F.col("status") == OK).alias("n_answered"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
        F.avg("confidence").alias("mean_confidence"),
    )


def frequent_requests(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return argument combinations used by at least ``min_percent`` of fully specified runs.

    Deduplicating runs already requires a shuffle, after which exact counts cost no more than an
    approximate sketch.
    """
    runs = deduplicate_runs(requests.dropna(subset=ARGUMENTS))
    counts = materialize(runs.groupBy(ARGUMENTS).agg(F.count("*").alias("n_runs")))
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_runs")).scalar())
    return with_total.filter(100 * F.col("n_runs") >= min_percent * F.col("n_total"))
