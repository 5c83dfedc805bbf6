"""Plain-text input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row ``value`` per line of the text files under ``path``."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path)


def write_tuples(df: DataFrame, path: str, key: str = "word", count: str = "cnt", mode: str = "errorifexists") -> None:
    """Write ``(key,count)`` lines, unescaped, in the frame's order; an existing folder is an error."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value")
    df.select(line).write.mode(mode).text(path)


def write_lines(df: DataFrame, column: str, path: str, line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write one column as text lines ending in ``line_sep``."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)
