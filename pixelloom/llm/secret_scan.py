"""Detect credentials in text using regex rules and sliding-window entropy.

The scan is built entirely from Column expressions, so it runs as a single map stage in the JVM
with no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelloom.llm.documents import select_id_and_text


class SecretRule(NamedTuple):
    """A Java regex for a known secret format.

    Capture group ``group`` holds the secret. It must end the match and have at least ``min_length``
    characters. The reported span covers only the secret unless ``whole_match`` is set, in which
    case it covers the full match, including e.g. the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


class CharacterClass(NamedTuple):
    """An alphabet and threshold for entropy-based detection.

    A run of these characters is flagged if any window has at least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# At this window size, random strings average 3.5 (hex) and 4.2 (base64) bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: words, paths, constants, camel case, numbers, UUIDs, placeholders.
ALLOW_LIST = (
    "^[A-Z]?[a-z/_-]+$",
    "^[A-Z/_-]+$",
    "^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
    "^[0-9]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "(?i)example|placeholder|changeme|abcdefgh|01234567",
)

_MATCHES_TYPE = "ARRAY<STRUCT<whole: STRING, value: STRING, `end`: INT>>"
_SUM_BLOCK_SIZE = 256
# Fixed-point scale for sums of count * log2(count), to avoid rounding drift as the window slides.
_UNITS_PER_BIT = 1 << 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks because each append copies the array."""

    def cumsum_from_zero(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(F.lit(0)),
            lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
        )

    def cumsum_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: cumsum_from_zero(F.slice(array, start, _SUM_BLOCK_SIZE)),
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _SUM_BLOCK_SIZE), lambda total: total + offset
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = cumsum_from_zero(
            F.transform(blocks, lambda block: F.element_at(block, -1))
        )
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), add_offset)
        )

    return _let(_let(values, cumsum_blocks), merge_blocks)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return leftmost non-overlapping matches as ``whole``, captured ``value`` and ``end``."""

    def add_positions(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        with_positions = F.arrays_zip(matches, values, _prefix_sums(lengths)).cast(
            _MATCHES_TYPE
        )
        return F.when(F.size(matches) > 0, with_positions).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_positions)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over a string's sliding windows, in bits per character.

    A window of w characters has entropy log2(w) - mass / w, where mass is the sum of
    count * log2(count). Each step changes two counts, so only those two terms are updated.
    ``candidate`` must contain only characters from the class and be at least one window long.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    terms = [
        round(n * math.log2(max(n, 1)) * _UNITS_PER_BIT) for n in range(window + 1)
    ]
    deltas = F.lit([after - before for before, after in pairwise(terms)])

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("lowest")
        )

    def find_min_mass(symbols: Column) -> Column:
        def update_state(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - window)
            counts = F.transform(
                acc["counts"],
                lambda n, symbol: (
                    n
                    + (symbol == incoming).cast("int")
                    - symbol.eqNullSafe(outgoing).cast("int")
                ),
            )
            decrement = F.when(
                index >= window, deltas[acc["counts"][outgoing] - 1]
            ).otherwise(0)
            mass = acc["mass"] + deltas[acc["counts"][incoming]] - decrement
            min_mass = F.when(index >= window - 1, F.least(acc["lowest"], mass))
            return F.when(incoming == outgoing, acc).otherwise(
                make_state(counts, mass, min_mass)
            )

        zero_counts = F.array_repeat(F.lit(0), len(alphabet))
        initial = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, update_state
        )["lowest"]

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - _let(symbols, find_min_mass) / (window * _UNITS_PER_BIT)


def secret_spans(
    text: Column,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``kind, start, end, entropy`` structs; see ``scan_secrets``."""
    kinds = [detector.kind for detector in (*rules, *classes)]
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def make_span(
        match: Column, kind: str, entropy: Column, field: str = "value"
    ) -> Column:
        return F.struct(
            (match["end"] - F.length(match[field])).alias("start"),
            F.lit(kinds.index(kind)).alias("kind"),
            match["end"].alias("end"),
            entropy.cast("double").alias("entropy"),
        )

    def find_rule_spans(rule: SecretRule) -> Column:
        matches = _matches(text, rule.pattern, rule.group)
        valid_matches = F.filter(
            matches, lambda match: F.length(match["value"]) >= rule.min_length
        )
        field = "whole" if rule.whole_match else "value"
        return F.transform(
            valid_matches, lambda match: make_span(match, rule.kind, F.lit(None), field)
        )

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        runs = _matches(
            text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        )
        scored_spans = F.transform(
            F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern)),
            lambda run: make_span(
                run, char_class.kind, max_window_entropy(run["value"], char_class)
            ),
        )
        return F.filter(
            scored_spans, lambda span: span["entropy"] >= char_class.min_bits
        )

    return F.transform(
        F.sort_array(
            F.concat(*map(find_rule_spans, rules), *map(find_entropy_spans, classes))
        ),
        lambda span: F.struct(
            F.lit(kinds)[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "entropy")),
        ),
    )


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind, start, end, entropy``) for each input row.

    Each rule yields its leftmost non-overlapping matches, with null entropy. Each character class
    yields its maximal runs that contain a high-entropy window, unless an allow-list pattern matches
    within the run. Offsets are zero-based code point positions with an exclusive end. Spans are
    sorted by start, then by kind in the order given.

    Null and empty texts have no spans. Rows are scanned independently, so null ids are preserved
    and duplicate rows produce duplicate results. Other columns are ignored, and empty input
    produces empty output.
    """
    spans = secret_spans(F.col("text"), rules, classes, allow_list)
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))
