"""Splitting delimited lines into fields without a CSV parser.

Fields are separated by a single literal character; quotes are ordinary characters, extra
fields are ignored, and trailing empty fields are dropped before counting, so ``a,b,c,`` has
three fields and an empty line has none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
# Decimal notation (optional sign, digits with an optional fraction, optional exponent) or NaN.
DOUBLE_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"


def split_fields(line: Column | str, sep: str = ",", drop_trailing_empty: bool = True) -> Column:
    """Array of the fields of ``line``; with ``drop_trailing_empty`` an empty line gives []."""
    line = F.col(line) if isinstance(line, str) else line
    quoted = re.escape(sep)
    if not drop_trailing_empty:
        return F.split(line, quoted, -1)
    body = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, quoted, -1))
