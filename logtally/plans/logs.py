"""Jobs that write a cleaner copy of the access log for the other jobs to read.

Each writes to ``out``, a folder that must not exist yet, and returns what it reads back from
there. Without ``out`` a new folder below the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.layout import new_folder
from logtally.plans.access import LOG
from logtally.sources.access_log import epoch_seconds_to_timestamp
from logtally.sources.tables import read_table
from logtally.sources.text import read_lines

__all__ = ["deduplicated_access_log", "import_text_access_log"]


def deduplicated_access_log(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, out: str | None = None
) -> DataFrame:
    """The access log with each delivery once: ``record_id, line, received_at``.

    Pass ``out`` as the ``log`` of any access-log job to stop counting redeliveries. Should two
    rows of one id differ, the earlier received one is kept.
    """
    records = read_table(spark, LOG, tables, log)
    kept = records.groupBy("record_id").agg(F.min(F.struct("received_at", "line")).alias("kept"))
    kept = kept.select("record_id", "kept.line", "kept.received_at")
    out = out or new_folder(spark)
    kept.write.mode("errorifexists").parquet(out)
    return spark.read.schema(kept.schema).parquet(out)


def import_text_access_log(
    spark: SparkSession, log: str, *, out: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Import the text files under ``log``: ``event_time, ip, host, url, status, bytes, agent``.

    The typed table has a folder for each UTC day (column ``day``). Lines with fewer than seven
    fields or with an event time, status or size that is no number go to ``quarantine`` with
    the reason. Fields after the seventh are ignored.
    """
    fields = F.split("value", r"\|", -1)
    lines = read_lines(spark, log).select("value", fields.alias("f"))

    def digits(index: int, most: int):
        return F.get("f", F.lit(index)).rlike(rf"^[0-9]{{1,{most}}}\z")

    reason = (
        F.when(F.size("f") < 7, "fewer than 7 fields")
        .when(~digits(0, 10), "event time is not a number of seconds")
        .when(~digits(4, 9), "status is not a number")
        .when(~digits(5, 18), "size is not a number")
    )
    lines = lines.withColumn("reason", reason)
    texts = {name: F.get("f", F.lit(i)) for i, name in enumerate(["time", "ip", "host", "url", "status", "bytes", "agent"])}
    typed = lines.where("reason is null").select(
        epoch_seconds_to_timestamp(texts["time"]).alias("event_time"),
        *(texts[c].alias(c) for c in ("ip", "host", "url")),
        texts["status"].try_cast("int").alias("status"),
        texts["bytes"].try_cast("bigint").alias("bytes"),
        texts["agent"].alias("agent"),
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    out, quarantine = out or new_folder(spark), quarantine or new_folder(spark)
    lines.where("reason is not null").select("value", "reason").write.mode("errorifexists").parquet(quarantine)
    # Gathers each day in few files; days with many rows are still split over several tasks.
    days = typed.withColumn("day", day).hint("rebalance", "day")
    days.write.mode("errorifexists").partitionBy("day").parquet(out)
    return spark.read.schema(days.schema).parquet(out).select(*typed.columns)
