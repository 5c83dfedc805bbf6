"""Record reports over comma-separated person lines (``line_no, line``).

Every report keeps only well-formed lines (see :mod:`logtally.sources.persons`); repeated
lines give repeated rows. Sorted reports use a global sort, which Spark runs as a sampled
range partitioning followed by per-partition sorts, so no task ever holds the whole table.
NaN values sort above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.geomean import geometric_mean
from logtally.operators.sorting import sort_by
from logtally.sources.persons import parse_person_lines, person_records
from logtally.sources.tables import read_table

__all__ = [
    "load_person_records",
    "ranked_person_report",
    "person_report_projected",
    "high_value_persons",
    "sort_persons_value_desc_age_asc",
    "sort_persons_value_asc_age_asc",
    "geometric_mean_value_by_age",
]

PERSONS = "person_records"
COLUMNS = ["id", "name", "age", "value"]


def read_persons(spark: SparkSession, tables: str | None = None, persons: str | None = None) -> DataFrame:
    """Well-formed persons ``line_no, line, id, name, age, value``."""
    return person_records(read_table(spark, PERSONS, tables, persons))


def load_person_records(
    spark: SparkSession,
    tables: str | None = None,
    *,
    persons: str | None = None,
    out: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Typed ``line_no, id, name, age, value``; with ``out`` and ``quarantine`` both are written."""
    typed, malformed = parse_person_lines(read_table(spark, PERSONS, tables, persons))
    if out is None and quarantine is None:
        return typed
    if out is None or quarantine is None:
        raise ValueError("give both out and quarantine, or neither")
    typed.write.mode("errorifexists").parquet(out)
    malformed.write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(out)


def ranked_records(
    persons: DataFrame,
    columns: list[str] | None = None,
    above: float | None = None,
    keys: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Person rows sorted by ``keys`` (default value then age, both descending).

    ``above`` keeps rows whose value is strictly greater (NaN counts as greater), and
    ``columns`` projects the output.
    """
    if above is not None:
        persons = persons.where(F.col("value") > F.lit(float(above)))
    # The unique line number breaks ties, so the range partitioner of the sort can split a
    # heavily repeated (value, age) pair across tasks instead of sending it to one.
    tie_break = ["line_no"] if "line_no" in persons.columns else None
    ordered = sort_by(persons, keys or [("value", "desc"), ("age", "desc")], tie_break)
    return ordered.select(*(columns or COLUMNS))


def ranked_person_report(spark: SparkSession, tables: str | None = None, *, persons: str | None = None) -> DataFrame:
    """All persons by value descending, then age descending."""
    return ranked_records(read_persons(spark, tables, persons))


def person_report_projected(spark: SparkSession, tables: str | None = None, *, persons: str | None = None) -> DataFrame:
    """``name, age, value`` of all persons by value descending, then age descending."""
    return ranked_records(read_persons(spark, tables, persons), columns=["name", "age", "value"])


def high_value_persons(
    spark: SparkSession, tables: str | None = None, *, persons: str | None = None, threshold: float = 90
) -> DataFrame:
    """Persons with value strictly above ``threshold``, by value then age, both descending."""
    return ranked_records(read_persons(spark, tables, persons), above=threshold)


def sort_persons_value_desc_age_asc(
    spark: SparkSession, tables: str | None = None, *, persons: str | None = None
) -> DataFrame:
    """All persons by value descending, then age ascending."""
    return ranked_records(read_persons(spark, tables, persons), keys=[("value", "desc"), ("age", "asc")])


def sort_persons_value_asc_age_asc(
    spark: SparkSession, tables: str | None = None, *, persons: str | None = None
) -> DataFrame:
    """All persons by value ascending, then age ascending; NaN values come last."""
    return ranked_records(read_persons(spark, tables, persons), keys=[("value", "asc"), ("age", "asc")])


def geometric_mean_value_by_age(
    spark: SparkSession, tables: str | None = None, *, persons: str | None = None
) -> DataFrame:
    """Geometric mean of the values per age: ``age, gm, n``."""
    rows = read_persons(spark, tables, persons)
    return rows.groupBy("age").agg(geometric_mean("value").alias("gm"), F.count("value").alias("n"))
