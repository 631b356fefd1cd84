"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from pixelloom.operators.ordering import example_at
from tests.support.sql import QUERIES


@pytest.fixture
def steps(capsys):
    """Return a function that lists a DataFrame's physical operators as (name, details) pairs."""

    def parse_plan(df) -> list[tuple[str, str]]:
        df.explain("formatted")
        return re.findall(
            r"^\(\d+\) (.+)\n((?:.+\n)*)", capsys.readouterr().out, re.MULTILINE
        )

    return parse_plan


def get_operator_details(plan: list[tuple[str, str]], prefix: str) -> list[str]:
    return [details for operator, details in plan if operator.startswith(prefix)]


@pytest.mark.parametrize(
    "name",
    [
        "evaluate_model",
        "compare_models",
        "model_disagreements",
        "confusion_matrix",
        "confident_mistakes",
        "class_roc_auc",
        "approx_brightness_quantiles",
    ],
)
def test_images_use_one_scan_one_arrow_udf_and_no_shuffle(
    spark, sample_dir, steps, name
):
    plan = steps(QUERIES[name](spark, sample_dir))
    assert (
        len(
            [
                scan
                for scan in get_operator_details(plan, "Scan parquet")
                if "pixels" in scan
            ]
        )
        == 1
    )
    assert (
        len(
            get_operator_details(plan, "ArrowEvalPython")
            + get_operator_details(plan, "MapInArrow")
        )
        == 1
    )
    assert not any(
        re.search(r"\bpixels#", shuffle)
        for shuffle in get_operator_details(plan, "Exchange")
    )
    assert not any("first(pixels" in details for _, details in plan)
    for slow_operator in (
        "BatchEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert not get_operator_details(plan, slow_operator)


@pytest.mark.parametrize(
    "name",
    ["class_mean_images", "pixel_histogram", "hidden_unit_activity", "loss_gradient"],
)
def test_only_candidate_duplicate_images_are_shuffled(spark, sample_dir, steps, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = steps(QUERIES[name](session, sample_dir))
    [shuffle_index] = [
        i
        for i, operator in enumerate(plan)
        if re.match(r"(?s)Exchange.*first#", "".join(operator))
    ]
    joins = get_operator_details(plan[:shuffle_index], "BroadcastHashJoin")
    assert "LeftSemi" in joins[-1] and "_bits" in joins[-1]
    assert not any(
        re.search(r"\bpixels#", shuffle)
        for shuffle in get_operator_details(plan, "Exchange")
    )
    assert (
        len(
            get_operator_details(plan, "ArrowEvalPython")
            + get_operator_details(plan, "MapInArrow")
        )
        == 1
    )
    for slow_operator in (
        "BatchEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert not get_operator_details(plan, slow_operator)


@pytest.mark.parametrize(
    "name",
    ["class_probabilities", "dense_layer", "ensemble_predictions", "score_vectors"],
)
def test_scoring_does_not_shuffle(spark, sample_dir, steps, name):
    plan = steps(QUERIES[name](spark, sample_dir))
    assert len(get_operator_details(plan, "ArrowEvalPython")) == 1
    assert not get_operator_details(plan, "Exchange")


@pytest.mark.parametrize("name", ["count_labels", "select_split", "decode_labels"])
def test_label_queries_prune_pixels_column(spark, sample_dir, steps, name):
    scans = get_operator_details(
        steps(QUERIES[name](spark, sample_dir)), "Scan parquet"
    )
    assert scans and not any("pixels" in scan for scan in scans)


def test_filters_are_pushed_down_to_scan(spark, sample_dir, sample, steps):
    [scan] = get_operator_details(
        steps(QUERIES["confidence_calibration"](spark, sample_dir)), "Scan parquet"
    )
    assert "EqualTo(split,test)" in scan and "source_id" not in scan
    example_df = example_at(sample.saved_examples.filter("data_path = 'runs/main'"), 3)
    [scan] = get_operator_details(steps(example_df), "Scan parquet")
    assert "EqualTo(pos," in scan


def test_confident_mistakes_applies_group_limit_before_shuffle(
    spark, sample_dir, steps
):
    limits = get_operator_details(
        steps(QUERIES["confident_mistakes"](spark, sample_dir)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)
