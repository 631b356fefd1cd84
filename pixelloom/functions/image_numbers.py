"""Parsing of user-supplied image numbers: 0-based indices, with negatives counting from the end."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelloom.errors import ImageNumberError

_INTEGER_PATTERN = r"[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*"


def parse_image_number(image_number: int | str) -> int:
    """Parse a job's image number argument with the same pattern used for request columns."""
    match = re.fullmatch(_INTEGER_PATTERN, str(image_number))
    if match is None:
        raise ImageNumberError(f"image number {image_number!r} is not an integer")
    return int(match.group(1))


def is_integer(text: Column) -> Column:
    """Check whether the text is ASCII digits of any length, with optional sign and whitespace."""
    return F.coalesce(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), F.lit(False))


def image_index(text: Column, n_rows: Column) -> Column:
    """Resolve the text to a 0-based index below ``n_rows``; null if malformed or out of range."""
    number = F.regexp_extract(text, rf"\A{_INTEGER_PATTERN}\z", 1).try_cast("bigint")
    return F.when(number.between(-n_rows, n_rows - 1), F.pmod(number, n_rows))
