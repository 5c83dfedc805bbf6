"""Streaming jobs over a growing folder of course-log Parquet files (``visit_id, url, visited_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.urls import url_item
from logtally.operators.ranking import top_n_per_group
from logtally.sources.course_log import course_views, parse_course_visits
from logtally.streaming import COURSE_SCHEMA
from logtally.streaming.runner import start
from logtally.streaming.results import batch_writer, read_result


def course_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``source``, oldest files first."""
    reader = spark.readStream.schema(COURSE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_teacher_popularity(
    spark: SparkSession, source: str, result: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> list[StreamingQuery]:
    """Running views per teacher over every row, kept in the keyed result table ``result``."""
    teachers = course_stream(spark, source, files_per_batch).select(url_item("url").alias("teacher"))
    counts = teachers.groupBy("teacher").agg(F.count(F.lit(1)).alias("cnt"))
    return [start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(result, ["teacher"])), checkpoint, once)]


def read_teacher_popularity(spark: SparkSession, result: str) -> DataFrame:
    """Current ``teacher, cnt``."""
    return read_result(spark, result, ["teacher"], "teacher STRING, cnt BIGINT")


def start_pair_counts(
    spark: SparkSession, source: str, result: str, checkpoint: str, files_per_batch: int | None = None, once: bool = True
) -> list[StreamingQuery]:
    """Running views per well-formed (subject, teacher), kept in the keyed result table ``result``."""
    views = course_views(course_stream(spark, source, files_per_batch))
    counts = views.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    return [start(counts.writeStream.outputMode("update").foreachBatch(batch_writer(result, ["subject", "teacher"])), checkpoint, once)]


def read_top_teachers_per_subject(spark: SparkSession, result: str, n: int = 3) -> DataFrame:
    """The current ``n`` most viewed teachers per subject, ranked from the running pair counts."""
    counts = read_result(spark, result, ["subject", "teacher"], "subject STRING, teacher STRING, cnt BIGINT")
    return top_n_per_group(counts, ["subject"], "cnt", ["teacher"], n).select("subject", "teacher", "cnt", "rn")


def start_course_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Typed rows appended exactly once to ``out``, malformed rows (raw url, reason) to ``quarantine``."""
    typed, malformed = parse_course_visits(course_stream(spark, source, files_per_batch))
    return [
        start(typed.writeStream.format("parquet").option("path", out), f"{checkpoint}/typed", once),
        start(malformed.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine", once),
    ]
