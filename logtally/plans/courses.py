"""Popularity jobs over the course log (``visit_id, url, visited_at``).

A view's subject is the first host label of its URL and its teacher is the text after the
last '/'. Rows whose URL has no scheme are malformed and left out of every per-subject result;
the overall teacher ranking counts every row. Repeated deliveries count as views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.urls import url_item
from logtally.operators.aggregates import count_by, nest_by
from logtally.operators.layout import materialize, new_folder, replicate
from logtally.operators.ranking import bottom_n_per_group, top_k, top_n_per_group
from logtally.sources.course_log import course_views, parse_course_visits
from logtally.sources.tables import read_table, table_path, version_tag
from logtally.sources.text import write_lines
from logtally.streaming.results import attempt_folder, latest_full, write_full

__all__ = [
    "subject_teacher_counts",
    "teacher_popularity",
    "top_teachers_per_subject",
    "bottom_teachers_per_subject",
    "nested_top_teachers",
    "distinct_subjects",
    "top_teacher_pairs_overall",
    "teachers_in_several_subjects",
    "daily_top_teachers_per_subject",
    "top_teachers_in_subject",
    "ingest_course_visits",
    "replicate_course_log",
    "visits_per_subject",
    "first_and_last_visit_per_teacher",
    "teacher_trend_by_week",
    "subject_reports",
]

LOG = "course_visits"


def _log(spark: SparkSession, tables: str | None, log: str | None) -> DataFrame:
    return read_table(spark, LOG, tables, log)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def pair_counts(visits: DataFrame) -> DataFrame:
    """``subject, teacher, cnt`` over the well-formed views of a raw course log."""
    return count_by(course_views(visits.select("url")), "subject", "teacher")


def subject_teacher_counts(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Views per (subject, teacher)."""
    return pair_counts(_log(spark, tables, log))


def teacher_popularity(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Views per teacher over every row, most viewed first; a name under several subjects merges."""
    visits = _log(spark, tables, log).select(url_item("url").alias("teacher"))
    return count_by(visits, "teacher").orderBy(F.col("cnt").desc(), F.col("teacher"))


def top_teachers_per_subject(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, n: int = 3
) -> DataFrame:
    """The ``n`` most viewed teachers of every subject: ``subject, teacher, cnt, rn``."""
    counts = pair_counts(_log(spark, tables, log))
    return top_n_per_group(counts, ["subject"], "cnt", ["teacher"], n).select("subject", "teacher", "cnt", "rn")


def bottom_teachers_per_subject(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, n: int = 3, colocate: bool = False
) -> DataFrame:
    """The ``n`` least viewed teachers seen under every subject; ``rn`` 1 is the least viewed.

    With ``colocate`` the raw views are hash-partitioned by subject before counting, so the
    counts and the ranking share one exchange. That ships every view instead of partial
    counts and puts all views of one subject in one task, so it only pays off when pairs
    repeat little and no subject dominates; the default two small exchanges are safer.
    """
    views = course_views(_log(spark, tables, log).select("url"))
    counts = count_by(views, "subject", "teacher", colocate=["subject"] if colocate else None)
    return bottom_n_per_group(counts, ["subject"], "cnt", ["teacher"], n).select("subject", "teacher", "cnt", "rn")


def nested_top_teachers(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, n: int = 3
) -> DataFrame:
    """One row per subject with ``items``: its ``n`` most viewed ``(teacher, cnt)`` in rank order."""
    top = top_teachers_per_subject(spark, tables, log=log, n=n)
    return nest_by(top, ["subject"], ["teacher", "cnt"], ["rn"])


def distinct_subjects(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Every subject found among the well-formed views, the empty subject included."""
    return course_views(_log(spark, tables, log).select("url")).select("subject").distinct()


def top_teacher_pairs_overall(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, k: int = 3
) -> DataFrame:
    """The ``k`` (subject, teacher) pairs with most views, ties by subject then teacher."""
    counts = pair_counts(_log(spark, tables, log))
    return top_k(counts, "cnt", ["subject", "teacher"], k).select("subject", "teacher", "cnt")


def teachers_in_several_subjects(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None
) -> DataFrame:
    """Teacher names seen under two or more subjects: ``teacher, n_subjects, cnt``."""
    counts = pair_counts(_log(spark, tables, log))
    per_teacher = counts.groupBy("teacher").agg(
        F.count(F.lit(1)).alias("n_subjects"), F.sum("cnt").cast("bigint").alias("cnt")
    )
    return per_teacher.where(F.col("n_subjects") >= 2)


def daily_top_teachers_per_subject(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, n: int = 3
) -> DataFrame:
    """Per UTC day and subject, the ``n`` most viewed teachers; views without a time are left out."""
    visits = _log(spark, tables, log).select("url", "visited_at").where(F.col("visited_at").isNotNull())
    days = course_views(visits).select(utc_day(F.col("visited_at")).alias("day"), "subject", "teacher")
    counts = count_by(days, "day", "subject", "teacher")
    ranked = top_n_per_group(counts, ["day", "subject"], "cnt", ["teacher"], n)
    return ranked.select("day", "subject", "teacher", "cnt", "rn")


def stored_pair_counts(spark: SparkSession, log: str, store: str | None = None) -> DataFrame:
    """Subject-teacher counts kept durably for reuse by later questions about single subjects.

    With ``store`` the counts are written once per version of the log (its files, sizes and
    modification times) under ``store/version=<tag>`` and read back by every later call, so a
    rerun or a second subject reads the small stored table instead of the log, while a
    changed log gets fresh counts; a filter on ``subject`` is pushed into that scan. Without
    ``store`` they are checkpointed in the session's checkpoint folder and reused by the
    returned frame.
    """
    if store is None:
        return materialize(pair_counts(read_table(spark, LOG, path=log)))
    target = f"{store.rstrip('/')}/version={version_tag(spark, log)}"
    if not latest_full(spark, target):  # an interrupted write has no commit record
        write_full(pair_counts(read_table(spark, LOG, path=log)), target)
    return spark.read.parquet(attempt_folder(target, latest_full(spark, target)))


def top_teachers_in_subject(
    spark: SparkSession,
    tables: str | None = None,
    *,
    log: str | None = None,
    subject: str = "bigdata",
    k: int = 3,
    store: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` most viewed teachers of one subject (exact, case-sensitive), in rank order.

    Pass ``counts`` (from :func:`stored_pair_counts`) to answer several subjects from one
    stored table.
    """
    if counts is None:
        counts = stored_pair_counts(spark, table_path(LOG, tables, log), store)
    chosen = counts.where(F.col("subject") == F.lit(subject))
    return top_k(chosen, "cnt", ["teacher"], k).select("subject", "teacher", "cnt")


def ingest_course_visits(
    spark: SparkSession,
    tables: str | None = None,
    *,
    log: str | None = None,
    out: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Typed ``visit_id, url, subject, teacher, visited_at`` rows of the well-formed views.

    With ``out`` and ``quarantine`` the typed rows and the malformed rows (raw url and reason)
    are written as Parquet folders (which must not exist yet), and a report ``outcome, rows``
    with the number of parsed and malformed rows is returned instead.
    """
    typed, malformed = parse_course_visits(_log(spark, tables, log))
    if out is None and quarantine is None:
        return typed
    if out is None or quarantine is None:
        raise ValueError("give both out and quarantine, or neither")
    typed.write.mode("errorifexists").parquet(out)
    malformed.write.mode("errorifexists").parquet(quarantine)
    return ingest_report(spark, out, quarantine)


def ingest_report(spark: SparkSession, out: str, quarantine: str) -> DataFrame:
    """Rows written to the typed table and to the quarantine: ``outcome, rows``."""
    parsed = spark.read.parquet(out).agg(F.lit("parsed").alias("outcome"), F.count(F.lit(1)).alias("rows"))
    malformed = spark.read.parquet(quarantine).agg(F.lit("malformed").alias("outcome"), F.count(F.lit(1)).alias("rows"))
    return parsed.unionByName(malformed)


def replicate_course_log(
    spark: SparkSession,
    tables: str | None = None,
    *,
    log: str | None = None,
    copies: int = 20000,
    out: str | None = None,
) -> DataFrame:
    """``copies`` numbered copies of every url line: ``copy_id, url``, for load tests.

    With ``out`` the copies are also written as a text folder of CRLF-terminated lines.
    """
    copied = replicate(_log(spark, tables, log).select("url"), copies)
    if out is not None:
        write_lines(copied, "url", out, line_sep="\r\n")
    return copied


def visits_per_subject(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Views per subject over the well-formed course log: ``subject, cnt``, most viewed first.

    These are the totals that the per-teacher rankings of each subject break down.
    """
    views = course_views(_log(spark, tables, log).select("url")).select("subject")
    return count_by(views, "subject").orderBy(F.col("cnt").desc(), F.col("subject"))


def first_and_last_visit_per_teacher(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None
) -> DataFrame:
    """``teacher, first_visited_at, last_visited_at`` over every row; both null if no view has a time."""
    visits = _log(spark, tables, log).select(url_item("url").alias("teacher"), "visited_at")
    return visits.groupBy("teacher").agg(
        F.min("visited_at").alias("first_visited_at"), F.max("visited_at").alias("last_visited_at")
    )


def teacher_trend_by_week(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Views per (subject, teacher) and UTC week beside the week before.

    ``week`` (its Monday), ``subject, teacher, cnt, prev_cnt, change``. A week without views that
    follows one with views has a row too, up to the last week of the log.
    """
    visits = _log(spark, tables, log).select("url", "visited_at").where(F.col("visited_at").isNotNull())
    day = utc_day(F.col("visited_at"))
    weeks = course_views(visits).select(F.date_sub(day, F.weekday(day)).alias("week"), "subject", "teacher")
    counts = count_by(weeks, "week", "subject", "teacher")
    latest = weeks.agg(F.max("week")).scalar()
    pair = ["subject", "teacher"]
    own = counts.select("week", *pair, "cnt", F.lit(0).cast("bigint").alias("prev_cnt"))
    following = counts.select(
        F.date_add("week", 7).alias("week"), *pair, F.lit(0).cast("bigint").alias("cnt"), F.col("cnt").alias("prev_cnt")
    )
    both = own.unionByName(following.where(F.col("week") <= latest)).groupBy("week", *pair)
    both = both.agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    return both.withColumn("change", F.col("cnt") - F.col("prev_cnt"))


def subject_reports(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, out: str | None = None
) -> DataFrame:
    """Write one report per subject below ``out`` and return them all: ``subject, rn, teacher, cnt, share``.

    A report is a Parquet folder with every teacher of the subject in rank order, readable
    without the others. Its name starts with the subject's letters and digits and ends in a
    hash, so subjects that differ only in case or punctuation stay apart. ``out`` must not
    exist yet; without it a new folder below the checkpoint folder is used.
    """
    counts = pair_counts(_log(spark, tables, log))
    subject = Window.partitionBy("subject")
    ranked = counts.select(
        "subject",
        F.row_number().over(subject.orderBy(F.col("cnt").desc(), "teacher")).alias("rn"),
        "teacher",
        "cnt",
        (F.col("cnt") / F.sum("cnt").over(subject)).alias("share"),
    )
    readable = F.left(F.regexp_replace("subject", "[^A-Za-z0-9]", "_"), F.lit(40))
    named = ranked.withColumn("report", F.concat_ws("-", readable, F.left(F.sha2("subject", 256), F.lit(16))))
    out = out or new_folder(spark)
    named.sortWithinPartitions("report", "rn").write.mode("errorifexists").partitionBy("report").parquet(out)
    return spark.read.schema(named.schema).parquet(out).select(*ranked.columns)
