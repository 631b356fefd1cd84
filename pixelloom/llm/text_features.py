"""Language-agnostic text features for quality classification."""

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelloom.llm.documents import as_strings, slice_bounds

# Character classes: three explicit sets, then Unicode categories, then a catch-all.
_EXPLICIT_CHARACTER_SETS = ("\n", ".,", "!?")
_UNICODE_CATEGORIES = ("Lu", "L", "N", "Z", "P", "S", "")
N_KINDS = len(_EXPLICIT_CHARACTER_SETS) + len(_UNICODE_CATEGORIES)
N_FEATURES = N_KINDS + 6

# Added to ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_CHARACTERS = 40
_SMOOTHING_WORDS = 8


def character_kinds() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    Higher code points are clipped to the last entry on lookup.
    """

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        return len(_EXPLICIT_CHARACTER_SETS) + next(
            i for i, c in enumerate(_UNICODE_CATEGORIES) if category.startswith(c)
        )

    kinds = np.array(
        [classify(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )
    for kind, characters in enumerate(_EXPLICIT_CHARACTER_SETS):
        kinds[[ord(character) for character in characters]] = kind
    return kinds


def extract_features(text: str, kinds: np.ndarray) -> list[float]:
    """Return character class ratios, log mean word length and five repetition metrics."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(kinds.take(code_points, mode="clip"), minlength=N_KINDS)
    counts[kinds[ord("a")]] += _SMOOTHING_CHARACTERS - _SMOOTHING_WORDS
    counts[kinds[ord(" ")]] += _SMOOTHING_WORDS
    words, lines = text.split(), text.split("\n")
    frequencies = Counter(words)
    n_characters = len(text) + _SMOOTHING_CHARACTERS
    n_words = len(words) + _SMOOTHING_WORDS
    return [
        *(counts / n_characters),
        math.log(n_characters / n_words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        max(frequencies.values(), default=0) / n_words,
        (len(words) - len(frequencies)) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_characters,
    ]


def text_features(text: Column) -> Column:
    """Compute an array of ``N_FEATURES`` features over each full text, which must not be null."""

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = character_kinds()
        for texts in batches:
            docs = (
                doc for rows in slice_bounds(texts) for doc in as_strings(texts[rows])
            )
            yield pa.array(
                [extract_features(doc, kinds) for doc in docs], pa.list_(pa.float32())
            )

    # Nondeterministic so the optimizer does not inline the UDF wherever a feature is read.
    return features.asNondeterministic()(text)
