"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import math
import random
import re
from collections import Counter

import pytest

from pixelloom.llm.secret_scan import CHARACTER_CLASSES, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, plan

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def reference_secret_spans(text: str, group: int = 2) -> list[tuple]:
    """Find secret spans without an allow list, recomputing each window's entropy from scratch."""
    spans = [
        ("assign", *m.span(group), None)
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *m.span(), None)
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    for kind, alphabet, window_size, min_entropy in CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(alphabet)}]+", text):
            starts = range(len(match[0]) - window_size + 1)
            max_entropy = max(
                (entropy(match[0][i : i + window_size]) for i in starts), default=0
            )
            spans += [(kind, *match.span(), round(max_entropy, 6))] * (
                max_entropy >= min_entropy
            )
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows, **options) -> list[tuple]:
    results = scan_secrets(documents(spark, rows), **options).collect()
    return sorted_rows(
        (
            doc_id,
            [(*span[:3], span.entropy and round(span.entropy, 6)) for span in spans],
        )
        for doc_id, spans in results
    )


def test_spans_match_reference_scan(spark):
    rng = random.Random(1)
    literals = [
        "token",
        "API_KEY",
        "Passwd'",
        ": ",
        "=",
        '"',
        " ",
        "😀",
        "é\n",
        "AKIA",
        "a" * 30,
        "toKen",
    ]

    def make_fragment() -> str:
        noise = rng.randbytes(rng.randint(2, 24))
        encodings = [
            noise.hex(),
            base64.b64encode(noise).decode(),
            base64.b32encode(noise).decode(),
        ]
        return rng.choice(literals + encodings)

    rows = [
        (100 + n, "".join(make_fragment() for _ in range(40))) for n in range(60)
    ] + EDGE_CASE_ROWS
    rows += [(99, "😀 secret=abcdefg token: ab " * 3000), (98, "token: token: abcdefg")]
    expected = sorted_rows(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )
    assert run_secret_scan(spark, rows, allow_list=()) == expected
    assert len({span[0] for _, spans in expected for span in spans}) == 5


def test_detects_high_entropy_window_in_low_entropy_string(spark):
    text = "x" * 200 + "q8Zr3LpW0vTk7NbY2sHd5JgE" + "x" * 200
    [(_, [span])] = run_secret_scan(spark, [(1, f"see {text}.")])
    assert span == ("entropy_base64", 4, 428, pytest.approx(math.log2(24), abs=1e-6))


def test_allow_list_suppresses_only_entropy_spans(spark):
    false_positives = [
        "thequickbrownfoxjumpsoverlazydogs",
        "quickBrownFoxJumpsOverLazyDogs",
    ]
    rows = [*enumerate(false_positives), (2, "secret=q8Zr3LpW0vTk7NbYEXAMPLE2sHd5JgE")]
    assert all(
        spans[-1][0] == "entropy_base64"
        for _, spans in run_secret_scan(spark, rows, allow_list=())
    )
    assert run_secret_scan(spark, rows) == [
        (0, []),
        (1, []),
        (2, [("assign", 7, 38, None)]),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    query_plan = plan(
        scan_secrets(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", query_plan)


def test_empty_input_returns_no_rows(spark):
    assert run_secret_scan(spark, []) == []
