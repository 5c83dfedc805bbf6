"""Streaming jobs: restarts resume without loss or double counting, and batching does not matter."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtally.plans import courses, words
from logtally.streaming import access as access_streams
from logtally.streaming import courses as course_streams
from logtally.streaming import words as word_streams
from logtally.streaming.results import batch_writer, compact, read_result
from logtally.streaming.runner import await_all


def write_slices(df, order, folder, slices):
    """Write ``df`` as single-file folders in ascending ``order``, one per slice, oldest first."""
    # a single ordered window is fine for the small tables these tests feed
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order)))
    for i in range(1, slices + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/slice={i:05d}")


def test_word_count_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(tables, "text_lines.parquet"))
    staged = os.path.join(scratch, "staged")
    write_slices(lines, "line_id", staged, 3)
    feed, result, checkpoint = (os.path.join(scratch, n) for n in ("feed", "result", "checkpoint"))
    spark.read.parquet(f"{staged}/slice=00001").write.parquet(f"{feed}/slice=00001")
    word_streams.start_word_count(spark, feed, result, checkpoint)[0].awaitTermination()
    first = {r.word: r.cnt for r in word_streams.read_word_count(spark, result).collect()}
    for i in (2, 3):
        spark.read.parquet(f"{staged}/slice={i:05d}").write.parquet(f"{feed}/slice={i:05d}")
    word_streams.start_word_count(spark, feed, result, checkpoint, files_per_batch=1)[0].awaitTermination()
    word_streams.start_word_count(spark, feed, result, checkpoint)[0].awaitTermination()
    final = {r.word: r.cnt for r in word_streams.read_word_count(spark, result).collect()}
    batch = {r.word: r.cnt for r in words.word_count(spark, tables).collect()}
    assert final == batch
    assert sum(first.values()) < sum(final.values())


def test_top_teachers_stream_equals_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    visits = spark.read.parquet(os.path.join(tables, "course_visits.parquet"))
    feed = os.path.join(scratch, "feed")
    write_slices(visits, "visit_id", feed, 2)
    result = os.path.join(scratch, "result")
    for query in course_streams.start_pair_counts(spark, feed, result, os.path.join(scratch, "ck"), files_per_batch=1):
        query.awaitTermination()
    streamed = sorted(tuple(r) for r in course_streams.read_top_teachers_per_subject(spark, result).collect())
    assert streamed == sorted(tuple(r) for r in courses.top_teachers_per_subject(spark, tables).collect())


def test_course_ingest_is_exactly_once(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    visits = spark.read.parquet(os.path.join(tables, "course_visits.parquet"))
    feed = os.path.join(scratch, "feed")
    write_slices(visits, "visit_id", feed, 2)
    out, bad, ck = (os.path.join(scratch, n) for n in ("typed", "bad", "ck"))
    for _ in range(2):  # the second start finds nothing new
        for query in course_streams.start_course_ingest(spark, feed, out, bad, ck):
            query.awaitTermination()
    typed, malformed = spark.read.parquet(out), spark.read.parquet(bad)
    assert typed.count() + malformed.count() == visits.count()
    assert typed.count() == courses.ingest_course_visits(spark, tables).count()


TEN = 1_772_359_200  # 10:00 UTC


@pytest.fixture
def requests(spark, scratch):
    """Adds made-up requests, received at 13:00 UTC, to a feed of one file a call; and a rule for all of them."""
    spark.createDataFrame(
        [(1, "0.0.0.0|0.255.255.255|0|16777215|c|x|North|n|isp|a|p|0|0")], "rule_id BIGINT, line STRING"
    ).write.parquet(f"{scratch}/rules")

    def feed(number, *epochs):
        lines = [(i, f"{e}|0.0.0.{i}|h|http://a.example.org/t|200|1|agent", dt.datetime(2026, 3, 1, 13)) for i, e in enumerate(epochs)]
        arrived = spark.createDataFrame(lines, "record_id BIGINT, line STRING, received_at TIMESTAMP")
        arrived.coalesce(1).write.parquet(f"{scratch}/feed/slice={number:05d}")

    return feed


def hours(df):
    return {r.window_start.hour: r.counts for r in df.collect()}


def test_closed_hours_drop_rows_that_arrive_too_late(spark, scratch, requests):
    def run():
        args = (f"{scratch}/{name}" for name in ("feed", "rules", "out", "ck"))
        await_all(access_streams.start_closed_hourly_hits(spark, *args, files_per_batch=1))
        return hours(spark.read.parquet(f"{scratch}/out"))

    ten_years_ahead = TEN + 10 * 365 * 86400
    requests(1, TEN + 60, TEN + 120, ten_years_ahead)
    assert run() == {}
    requests(2, TEN + 180, TEN + 9000)  # 12:30 closes 10:00 to 11:00
    assert run() == {10: 3}
    requests(3, TEN + 900)
    assert run() == {10: 3}


def test_hourly_hits_count_late_rows_after_a_wrong_clock(spark, scratch, requests):
    args = [f"{scratch}/{name}" for name in ("feed", "rules", "result", "ck")]
    requests(1, TEN + 60, TEN + 10 * 365 * 86400 + 3600)
    await_all(access_streams.start_hourly_hits(spark, *args))
    requests(2, TEN + 120, TEN - 5 * 86400 - 3600)
    await_all(access_streams.start_hourly_hits(spark, *args))
    assert hours(access_streams.read_hourly_hits(spark, args[2])) == {10: 2, 11: 1, 9: 1}


def test_readers_open_the_latest_full_copy_and_later_batches(spark, scratch):
    table = f"{scratch}/table"
    store = batch_writer(table, ["word"], full_every=3)
    for batch in range(8):
        store(spark.createDataFrame([("every", batch), (f"only {batch}", batch)], "word string, cnt long"), batch)
    store(spark.createDataFrame([("every", 7), ("only 7", 7)], "word string, cnt long"), 7)  # replayed
    found = read_result(spark, table, ["word"])
    assert {r.word: r.cnt for r in found.collect()} == {"every": 7} | {f"only {n}": n for n in range(8)}
    opened = {file.split("epoch=")[1].split("/")[0] for file in found.inputFiles()}
    assert opened == {"5", "6", "7"}


def test_stream_goes_on_with_a_compacted_table(spark, scratch):
    def feed_line(number: int, text: str) -> None:
        row = spark.createDataFrame([(number, "f", text)], "line_id long, file_name string, value string")
        row.coalesce(1).write.parquet(f"{scratch}/feed/slice={number:05d}")

    def totals(result: str) -> dict[str, int]:
        return {r.word: r.cnt for r in word_streams.read_word_count(spark, f"{scratch}/{result}").collect()}

    def count_into(result: str) -> None:
        word_streams.start_word_count(spark, f"{scratch}/feed", f"{scratch}/{result}", f"{scratch}/ck")[0].awaitTermination()

    assert totals("result") == {}
    feed_line(0, "a b a")
    count_into("result")
    compact(spark, f"{scratch}/result", ["word"], f"{scratch}/compacted")
    assert totals("compacted") == totals("result") == {"a": 2, "b": 1}
    feed_line(1, "a c")
    count_into("compacted")
    assert totals("compacted") == {"a": 3, "b": 1, "c": 1}
