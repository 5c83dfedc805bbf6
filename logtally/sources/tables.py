"""Locating and reading input tables.

Jobs accept either a folder holding one Parquet table per name (``<folder>/<name>.parquet``)
or an explicit path for each input, so a caller can point one job at any copy of a table. An
explicit path that starts with ``text:`` names plain text files, in which each line is a row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.text import read_lines

TEXT = "text:"


def table_path(name: str, tables: str | None = None, path: str | None = None) -> str:
    """Explicit ``path`` if given, else ``<tables>/<name>.parquet``."""
    if path:
        return path
    if not tables:
        raise ValueError(f"give either a tables folder or a path for {name!r}")
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, tables: str | None = None, path: str | None = None) -> DataFrame:
    """Lazy scan of one table; column pruning and filters reach Parquet scans."""
    found = table_path(name, tables, path)
    if found.startswith(TEXT):
        return _text_table(spark, name, found.removeprefix(TEXT))
    return spark.read.parquet(found)


def _text_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Text lines with the columns of the table ``name``: lines are numbered and have no times."""
    line, number, no_time = F.col("value"), F.monotonically_increasing_id(), F.lit(None).cast("timestamp")
    columns = {
        "course_visits": {"visit_id": number, "url": line, "visited_at": no_time},
        "access_records": {"record_id": number, "line": line, "received_at": no_time},
        "ip_ranges": {"rule_id": number, "line": line},
        "person_records": {"line_no": number, "line": line},
        "text_lines": {"line_id": number, "file_name": F.col("_metadata.file_name"), "value": line},
    }
    if name not in columns:
        raise ValueError(f"{name} cannot be read from plain text")
    return read_lines(spark, path).select(*(c.alias(n) for n, c in columns[name].items()))


def table_version(spark: SparkSession, path: str) -> tuple:
    """Fingerprint of a table's files, their sizes and modification times; no contents are read."""
    files = spark.read.format("binaryFile").load(path.removeprefix(TEXT))
    seen = [F.xxhash64(F.lit(seed), "path", "length", "modificationTime") for seed in (1, 2)]
    return tuple(files.agg(F.count("*"), F.sum("length"), *map(F.bit_xor, seen)).first())


def version_tag(spark: SparkSession, path: str) -> str:
    """A short stable name for the current version of a table's files."""
    return hashlib.sha256(repr(table_version(spark, path)).encode()).hexdigest()[:16]
