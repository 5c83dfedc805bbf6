"""Streaming jobs over a growing folder of access-log Parquet files (``record_id, line, received_at``).

The range rules are a fixed table: they are checked once when a query starts (unreadable or
overlapping rules fail it). Rules of moderate size are broadcast to the stream, so labelling a
row costs a few hash probes and no shuffle; larger ones are joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally import UNKNOWN_PROVINCE
from logtally.operators.layout import stored
from logtally.operators.ranges import DEFAULT_MAX_BROADCAST_ROWS, range_lookup
from logtally.plans.access import checked_rules
from logtally.plans.clients import join_slots, request_slot, slot_totals
from logtally.sources.access_log import access_rows, parse_access_log
from logtally.streaming import ACCESS_SCHEMA
from logtally.streaming.results import batch_writer, read_result
from logtally.streaming.runner import start


def access_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``source``, oldest files first."""
    reader = spark.readStream.schema(ACCESS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def labelled_stream(
    spark: SparkSession, stream: DataFrame, rules: str, max_rules: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Well-formed rows of ``stream`` with ``ip_num``, ``event_time`` and ``province``."""
    usable, profile = checked_rules(spark, rules=rules)
    # The static side of a stream-static join is evaluated again for every micro-batch; keep
    # the checked rules instead of parsing them each time.
    usable = stored(usable)
    rows = access_rows(stream).drop("line")
    found = range_lookup(rows, usable, "ip_num", "snum", "enum", "province", max_broadcast_rows=max_rules, profile=profile, streaming=True)
    return found.withColumn("province", F.coalesce("province", F.lit(UNKNOWN_PROVINCE)))


def start_quarantine(stream: DataFrame, quarantine: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Malformed lines with a reason, appended exactly once to the Parquet folder ``quarantine``."""
    _, malformed = parse_access_log(stream)
    return start(malformed.writeStream.format("parquet").option("path", quarantine), checkpoint, once)


def start_hits_by_province(
    spark: SparkSession,
    source: str,
    rules: str,
    result: str,
    checkpoint: str,
    quarantine: str | None = None,
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Running hits per province (``未知`` included) kept in the keyed result table ``result``.

    ``checkpoint`` is a folder owned by these queries; with ``quarantine`` a second query
    sets malformed lines aside. ``once`` processes what has arrived and stops.
    """
    stream = access_stream(spark, source, files_per_batch)
    counts = labelled_stream(spark, stream, rules).groupBy("province").agg(F.count(F.lit(1)).alias("counts"))
    queries = [
        start(
            counts.writeStream.outputMode("update").foreachBatch(batch_writer(result, ["province"])),
            f"{checkpoint}/counts",
            once,
        )
    ]
    if quarantine is not None:
        queries.append(start_quarantine(stream, quarantine, f"{checkpoint}/quarantine", once))
    return queries


def read_hits_by_province(spark: SparkSession, result: str) -> DataFrame:
    """Current ``province, counts``."""
    return read_result(spark, result, ["province"], "province STRING, counts BIGINT")


def start_hourly_hits(
    spark: SparkSession,
    source: str,
    rules: str,
    result: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Hits per province in hourly event-time windows, updated as rows arrive.

    Rows count in their own hour however late they arrive, and a client with a wrong clock
    changes no hour but the one it names. The state holds one count for each hour and province.
    Rows without a readable event time are left out.
    """
    rows = labelled_stream(spark, access_stream(spark, source, files_per_batch), rules)
    hourly = (
        rows.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour"), "province")
        .agg(F.count(F.lit(1)).alias("counts"))
        .select(F.col("window.start").alias("window_start"), "province", "counts")
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(batch_writer(result, ["window_start", "province"]))
    return [start(writer, checkpoint, once)]


def read_hourly_hits(spark: SparkSession, result: str) -> DataFrame:
    """Current ``window_start, province, counts``."""
    return read_result(spark, result, ["window_start", "province"], "window_start TIMESTAMP, province STRING, counts BIGINT")


def start_closed_hourly_hits(
    spark: SparkSession,
    source: str,
    rules: str,
    out: str,
    checkpoint: str,
    lateness: str = "1 hour",
    clock_error: str = "1 hour",
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Hourly hits per province, each hour written once it closes; later rows are dropped.

    An hour closes when the latest event time seen passes its end by ``lateness``. Its final
    count is appended exactly once to the Parquet folder ``out``; rows arriving for a closed
    hour no longer count. Hours still open when the stream stops are not written yet.
    Rows dated more than ``clock_error`` after their arrival are left out, since they would
    close hours that are still filling.
    """
    rows = labelled_stream(spark, access_stream(spark, source, files_per_batch), rules)
    hourly = (
        rows.where(F.col("event_time") <= F.col("received_at") + F.expr(f"INTERVAL {clock_error}"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "province")
        .agg(F.count(F.lit(1)).alias("counts"))
        .select(F.col("window.start").alias("window_start"), "province", "counts")
    )
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", out)
    return [start(writer, checkpoint, once)]


def start_access_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Typed rows appended exactly once to ``out``, malformed lines to ``quarantine``."""
    stream = access_stream(spark, source, files_per_batch)
    typed, _ = parse_access_log(stream)
    return [
        start(typed.writeStream.format("parquet").option("path", out), f"{checkpoint}/typed", once),
        start_quarantine(stream, quarantine, f"{checkpoint}/quarantine", once),
    ]


def start_client_sessions(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    pause: int = 1800,
    lateness: str = "72 hours",
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Keep what :func:`read_client_sessions` needs to tell the visits of every client apart.

    Rows received more than ``lateness`` after their event time are left out; any other may still
    lengthen a visit or join two. So the stream counts requests by client, slot of the clock and
    url, and visits are put together when they are read. A busy client's state is spread over all tasks. It is
    forgotten once only rows that are left out could change it. The clock that decides this never
    runs ahead of the arrival times, whatever event times a row claims.
    """
    late = F.expr(f"INTERVAL {lateness}")
    rows = access_rows(access_stream(spark, source, files_per_batch)).where("event_time is not null")
    rows = rows.where(F.col("received_at") - late <= F.col("event_time")).withColumn("clock", F.least("event_time", "received_at"))
    hour = F.window("clock", "1 hour")
    counts = rows.withWatermark("clock", lateness).groupBy(hour, "ip_num", *request_slot(pause)).agg(*slot_totals())
    counts = counts.select(F.col("window.start").alias("hour"), "ip_num", "slot", "request_url", "first", "last", "hits")
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(result, _SLOT))
    return [start(writer, checkpoint, once)]


_SLOT = ["hour", "ip_num", "slot", "request_url"]


def read_client_sessions(spark: SparkSession, result: str, pause: int = 1800) -> DataFrame:
    """Current ``ip_num, session_start, session_end, hits, urls``, visits still going on included."""
    schema = "hour TIMESTAMP, ip_num BIGINT, slot BIGINT, request_url STRING, first BIGINT, last BIGINT, hits BIGINT"
    return join_slots(read_result(spark, result, _SLOT, schema), pause)


def start_deduplicated_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    disorder: str = "1 hour",
    files_per_batch: int | None = None,
    once: bool = True,
) -> list[StreamingQuery]:
    """Typed rows appended to ``out`` and malformed lines to ``quarantine``, each delivery once.

    Copies of a delivery share its ``record_id`` and ``received_at``. The stream comes in order of
    arrival, give or take ``disorder``, so a delivery is remembered for that long after its time;
    whatever is older than that can only be a copy and is left out.
    """
    stream = access_stream(spark, source, files_per_batch).withWatermark("received_at", disorder)
    stream = stream.dropDuplicates(["record_id", "received_at"])
    typed, _ = parse_access_log(stream)
    return [
        start(typed.writeStream.format("parquet").option("path", out), f"{checkpoint}/typed", once),
        start_quarantine(stream, quarantine, f"{checkpoint}/quarantine", once),
    ]
