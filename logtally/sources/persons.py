"""Comma-separated person lines ``id,name,age,value`` without a header.

At least four fields must remain after trailing empty fields are dropped; extra fields are
ignored and quotes are ordinary characters. ``id`` is a 64-bit integer, ``name`` raw text,
``age`` a 32-bit integer and ``value`` a double in decimal notation or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.sources.delimited import parse_fields


PERSON_SCHEMA = "id BIGINT, name STRING, age INT, value DOUBLE"


def with_person_fields(lines: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """Add ``id, name, age, value`` and ``reason`` (NULL when the line is well formed)."""
    return parse_fields(lines, line, PERSON_SCHEMA, sep, on_error="flag")


def person_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed persons: the input columns plus ``id, name, age, value``."""
    return with_person_fields(lines, line).where(F.col("reason").isNull()).drop("reason")


def parse_person_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``line_no, id, name, age, value`` and malformed lines ``line_no, line, reason``."""
    parsed = with_person_fields(lines)
    typed = parsed.where(F.col("reason").isNull()).select("line_no", "id", "name", "age", "value")
    malformed = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return typed, malformed
