"""Typed records from delimited text lines, without a CSV parser.

Lines are split on a single literal separator; quotes are ordinary characters, fields past
the last one used are ignored, and trailing empty fields are dropped before counting. Each
output field is taken by position and converted strictly: integers are an optional '-' and
ASCII digits within the type's range, doubles are decimal notation or ``NaN``, strings are
kept raw. What happens to a line that fails is chosen by ``on_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from logtally.functions.records import DOUBLE_PATTERN, INT_PATTERN, split_fields

ON_ERROR = ("fail", "drop", "null", "flag")


def _convert(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return F.when(text.rlike(INT_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_fields(
    df: DataFrame,
    column: str,
    schema: StructType | str,
    sep: str = ",",
    positions: list[int] | None = None,
    on_error: str = "fail",
    reason: str = "reason",
) -> DataFrame:
    """Add the typed fields of ``schema`` parsed from the text column ``column``.

    ``positions`` gives the zero-based field of each output column (default 0, 1, 2, ...).
    ``on_error``: ``"fail"`` raises on the first malformed line, ``"drop"`` leaves malformed
    lines out, ``"null"`` keeps them with NULL fields, and ``"flag"`` keeps them and adds the
    column ``reason`` (NULL for a good line).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    clashing = sorted(set(schema.fieldNames()) & set(df.columns))
    if clashing:
        raise ValueError(f"schema fields {clashing} already exist as columns; rename them first")
    positions = positions or list(range(len(schema.fields)))
    if len(positions) != len(schema.fields):
        raise ValueError("one position per schema field")
    staged = df.withColumn("_fields", split_fields(column, sep))
    needed = max(positions) + 1
    typed = {f.name: _convert(F.get(F.col("_fields"), p), f.dataType) for f, p in zip(schema.fields, positions)}
    problems = [F.when(F.size("_fields") < needed, F.lit(f"fewer than {needed} fields"))]
    for f in schema.fields:
        problems.append(F.when(typed[f.name].isNull(), F.lit(f"{f.name} is not {f.dataType.simpleString()}")))
    why = F.coalesce(*problems)
    parsed = staged.select("*", *[v.alias(k) for k, v in typed.items()], why.alias("_why")).drop("_fields")
    if on_error == "fail":
        check = F.when(F.col("_why").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("_why"), F.lit(": "), F.col(column)))
        )
        return parsed.where(check).drop("_why")
    if on_error == "drop":
        return parsed.where(F.col("_why").isNull()).drop("_why")
    if on_error == "null":
        return parsed.select(
            *[c for c in df.columns],
            *[F.when(F.col("_why").isNull(), F.col(f.name)).alias(f.name) for f in schema.fields],
        )
    return parsed.withColumnRenamed("_why", reason)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    positions: list[int] | None = None,
    on_error: str = "fail",
) -> DataFrame:
    """Typed records from the text files under ``path`` (see :func:`parse_fields`)."""
    lines = spark.read.text(path).withColumnRenamed("value", "_line")  # a field may be named "value"
    return parse_fields(lines, "_line", schema, sep, positions, on_error).drop("_line")
