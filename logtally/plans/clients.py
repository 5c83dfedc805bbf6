"""What clients do in the access log: their visits, the pages they share, how many there are and how many return.

A client is one numeric address. Lines without a readable client address are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.urls import url_group, url_has_scheme, url_item
from logtally.operators.aggregates import count_by
from logtally.operators.layout import new_folder, stored
from logtally.operators.ranking import top_n_per_group
from logtally.plans.access import read_access
from logtally.plans.courses import utc_day

__all__ = [
    "client_sessions",
    "teachers_viewed_together",
    "active_clients_by_day",
    "weekly_client_retention",
    "busiest_hour_per_client",
    "suggested_teachers_per_client",
]

# log2 of the number of hashes in a day's summary of clients: about 0.8% standard error.
DAY_SUMMARY_LG_K = 14
# What a task that looks for suggestions holds at a time: pages requested by its clients, pairs of close pages, and scores.
REQUESTS_AT_ONCE, PAIRS_AT_ONCE, SCORES_AT_ONCE = 200_000, 1_000_000, 2_000_000


def client_sessions(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, pause: int = 1800
) -> DataFrame:
    """Visits of every client, split at pauses of more than ``pause`` seconds.

    ``ip_num, session_start, session_end, hits, urls``; rows without an event time are left
    out. Requests within the same ``pause``-long slot of the clock always belong together, so
    they are combined before the shuffle and only slots are put in order. A client that sends
    a large part of the log therefore costs one row per slot, not one per request.
    """
    rows = read_access(spark, tables, log).where(F.col("event_time").isNotNull())
    return join_slots(rows.groupBy("ip_num", *request_slot(pause)).agg(*slot_totals()), pause)


def request_slot(pause: int) -> list[Column]:
    """What requests of one client are combined by: the ``slot`` of the clock and the url."""
    return [F.floor(F.unix_seconds("event_time") / pause).alias("slot"), F.col("request_url")]


def slot_totals() -> list[Column]:
    at = F.unix_seconds("event_time")
    return [F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("hits")]


def join_slots(requests: DataFrame, pause: int) -> DataFrame:
    """Visits from requests combined by client, slot and url; several rows may share these."""
    slots = requests.groupBy("ip_num", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_client = Window.partitionBy("ip_num").orderBy("slot")
    before = F.lag("last").over(by_client)
    slots = slots.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > pause), F.col("first")))
    slots = slots.select("ip_num", "slot", F.last("opens", ignorenulls=True).over(by_client).alias("start"))
    sessions = requests.join(slots, ["ip_num", "slot"]).groupBy("ip_num", "start")
    sessions = sessions.agg(
        F.max("last").alias("end"), F.sum("hits").alias("hits"), F.count_distinct("request_url").alias("urls")
    )
    return sessions.select(
        "ip_num",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        "hits",
        "urls",
    )


def teachers_viewed_together(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """For every two teacher pages with a common client, the number of clients that requested both.

    ``subject_a, teacher_a, subject_b, teacher_b, clients``, the smaller page first. Queries and
    fragments of the requested URL are cut off. Repeated requests are dropped before pages are
    paired, so a client adds at most one to each pair.
    """
    pages = client_pages(spark, tables, log)
    left = pages.select("ip_num", F.col("subject").alias("subject_a"), F.col("teacher").alias("teacher_a"))
    right = pages.select("ip_num", F.col("subject").alias("subject_b"), F.col("teacher").alias("teacher_b"))
    ordered = F.struct("subject_a", "teacher_a") < F.struct("subject_b", "teacher_b")
    pairs = left.join(right, "ip_num").where(ordered)
    return count_by(pairs, "subject_a", "teacher_a", "subject_b", "teacher_b", out="clients")


def client_pages(spark: SparkSession, tables: str | None = None, log: str | None = None) -> DataFrame:
    """The teacher pages that each client requested, each once: ``ip_num, subject, teacher``."""
    url = F.regexp_extract("request_url", r"^[^?#]*", 0)
    rows = read_access(spark, tables, log).select("ip_num", url.alias("url")).where(url_has_scheme("url"))
    pages = rows.select("ip_num", url_group("url").alias("subject"), url_item("url").alias("teacher"))
    return pages.where("subject != '' and teacher != ''").distinct()


def write_day_summaries(spark: SparkSession, out: str, tables: str | None = None, log: str | None = None) -> None:
    """Store one summary of the active clients per UTC day: ``day, clients``, in the new folder ``out``.

    A summary is a sketch of at most 128 KB, however many clients the day had; sketches of any days can be merged.
    """
    rows = read_access(spark, tables, log).where(F.col("event_time").isNotNull())
    days = rows.groupBy(utc_day(F.col("event_time")).alias("day")).agg(F.theta_sketch_agg("ip_num", DAY_SUMMARY_LG_K).alias("clients"))
    days.write.mode("errorifexists").parquet(out)


def active_clients_between(spark: SparkSession, summaries: str, first: str, last: str) -> float:
    """Estimated number of distinct clients from the day ``first`` to the day ``last``, from stored summaries alone."""
    days = spark.read.parquet(summaries).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return float(days.agg(F.theta_sketch_estimate(F.theta_union_agg("clients", DAY_SUMMARY_LG_K))).first()[0] or 0)


def active_clients_by_day(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, store: str | None = None
) -> DataFrame:
    """Estimated distinct clients of each day and of the 7 and 30 days that end with it: ``day, clients_1d, clients_7d, clients_30d``.

    The day summaries are written to ``store`` (a new folder, by default below the checkpoint folder); from
    there :func:`active_clients_between` answers any other range of days. The standard error is about 0.8%.
    """
    store = store or new_folder(spark)
    write_day_summaries(spark, store, tables, log)
    days = spark.read.parquet(store)
    later = days.select(F.explode(F.sequence(F.lit(0), F.lit(29))).alias("age"), "day", "clients")
    later = later.withColumn("day", F.date_add("day", F.col("age"))).join(days.select("day"), "day", "left_semi")
    spans = {f"clients_{n}d": F.theta_union_agg(F.when(F.col("age") < n, F.col("clients")), DAY_SUMMARY_LG_K) for n in (1, 7, 30)}
    merged = later.groupBy("day").agg(*(sketch.alias(name) for name, sketch in spans.items()))
    return merged.select("day", *(F.theta_sketch_estimate(name).cast("double").alias(name) for name in spans))


def weekly_client_retention(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """How many of the clients first seen in one week came back in each later week.

    ``cohort_week, weeks_later, clients, cohort_size, share``. Weeks start on Monday (UTC) and are
    named by that date; week 0 is the cohort's own. Each client adds one row per week before anything is shuffled by client.
    """
    day = utc_day(F.col("event_time"))
    rows = read_access(spark, tables, log).where(F.col("event_time").isNotNull())
    weeks = rows.select("ip_num", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    clients = weeks.groupBy("ip_num").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    seen = clients.select("cohort_week", F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = count_by(seen.select("cohort_week", later), "cohort_week", "weeks_later", out="clients")
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("clients") / F.col("cohort_size"))


def busiest_hour_per_client(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, seconds: int = 3600
) -> DataFrame:
    """The most requests that each client sent within ``seconds``: ``ip_num, requests, peak, peak_start``.

    The span starts at one of the client's requests, at the earliest of several equal peaks; it need not start on the hour.
    Redelivered rows count once. Requests are counted per second first, and a client's seconds are
    dealt by slots of the clock: a span that starts in one slot ends in the next at the latest.
    """
    rows = read_access(spark, tables, log).where(F.col("event_time").isNotNull())
    rows = rows.select("record_id", "ip_num", F.unix_seconds("event_time").alias("at")).distinct()
    counts = count_by(rows, "ip_num", "at", out="n")
    slot = F.floor(F.col("at") / seconds)
    dealt = counts.withColumn("slot", F.explode(F.array(slot, slot - 1)))
    span = Window.partitionBy("ip_num", "slot").orderBy("at").rangeBetween(0, seconds - 1)
    dealt = dealt.withColumn("sent", F.sum("n").over(span)).where(F.col("slot") == slot)
    best = dealt.groupBy("ip_num").agg(F.sum("n").alias("requests"), F.max(F.struct("sent", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("ip_num", "requests", F.col("best.sent").alias("peak"), F.timestamp_seconds(-F.col("best.before")).alias("peak_start"))


def suggested_teachers_per_client(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, n: int = 5
) -> DataFrame:
    """Up to ``n`` teacher pages for every client that it has not requested yet: ``ip_num, rn, subject, teacher, score``.

    Two pages are close if many of their clients requested both (cosine of their client sets). A page
    scores the sum of its closeness to the pages that the client did request, rounded to 9 decimals; ties go by subject, then teacher.
    """
    visited = stored(client_pages(spark, tables, log))
    # Numbers rise with subject and teacher, so that ties can go by number.
    pages = count_by(visited, "subject", "teacher", out="n").orderBy("subject", "teacher")
    pages = stored(pages.withColumn("page", F.monotonically_increasing_id()))
    clients = visited.join(pages, ["subject", "teacher"]).groupBy("ip_num").agg(F.collect_list("page").alias("pages"))
    clients = stored(clients)
    pairs = clients.select("pages", F.explode("pages").alias("known")).select("known", F.explode("pages").alias("page"))
    close = count_by(pairs.where("known != page"), "known", "page", out="both").join(pages.select("page", "n"), "page")
    close = close.join(pages.select(F.col("page").alias("known"), F.col("n").alias("n_known")), "known")
    close = stored(close.select("known", "page", (F.col("both") / F.sqrt(F.col("n") * F.col("n_known"))).alias("closeness")))
    best = best_unseen(clients, close, n)
    best = top_n_per_group(best, ["ip_num"], "score", ["page"], n).join(pages, "page")
    return best.select("ip_num", "rn", "subject", "teacher", "score")


def best_unseen(clients: DataFrame, close: DataFrame, n: int) -> DataFrame:
    """``ip_num, page, score`` from ``ip_num, pages`` and ``known, page, closeness``: at least the ``n`` best pages of each client.

    A client may score nearly every page, so scores never leave the task that adds them up. Each task
    takes a share of the clients and a share of the pages, and passes on the ``n`` best of these.
    """
    shares = 1 + (clients.agg(F.sum(F.size("pages"))).first()[0] or 0) // REQUESTS_AT_ONCE
    blocks = 1 + close.count() // PAIRS_AT_ONCE
    asked = clients.select(F.pmod(F.xxhash64("ip_num"), F.lit(shares)).alias("share"), "ip_num", F.explode("pages").alias("known"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    close = close.withColumn("block", F.pmod("page", F.lit(blocks)).cast("int"))
    close = close.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))

    def rank(asked: pd.DataFrame, close: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"ip_num": np.zeros(0, np.int64), "page": np.zeros(0, np.int64), "score": np.zeros(0)})]
        close, asked = close.sort_values(["known", "page"]), asked.sort_values(["ip_num", "known"])
        pages, column = np.unique(close["page"], return_inverse=True)
        knowns, closeness = close["known"].to_numpy(), close["closeness"].to_numpy()
        clients, row = np.unique(asked["ip_num"], return_inverse=True)
        known = asked["known"].to_numpy()
        at_once = max(1, SCORES_AT_ONCE // max(1, len(pages)))
        for start in range(0, len(clients) if len(pages) else 0, at_once):
            names = clients[start : start + at_once]
            part = slice(*np.searchsorted(row, [start, start + at_once]))
            own, seen = row[part] - start, known[part]
            first = np.searchsorted(knowns, seen)
            length = np.searchsorted(knowns, seen, "right") - first
            pair = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
            cell = np.repeat(own, length) * len(pages) + column[pair]
            sums = np.bincount(cell, closeness[pair], len(names) * len(pages)).reshape(len(names), -1)
            # Sums that differ from a half by the error of adding up count as halves.
            scores = np.where(sums > 0, np.floor(sums * (1e9 * (1 + 1e-15)) + 0.5), -1)
            place = np.minimum(np.searchsorted(pages, seen), len(pages) - 1)
            here = pages[place] == seen
            scores[own[here], place[here]] = -1
            rows = np.arange(len(names))
            for _ in range(min(n, len(pages))):
                top = scores.argmax(axis=1)  # the first of equals
                score = scores[rows, top]
                kept = score >= 0
                found.append(pd.DataFrame({"ip_num": names[kept], "page": pages[top[kept]], "score": score[kept] / 1e9}))
                scores[rows, top] = -1
        return pd.concat(found)

    grouped = asked.groupBy("share", "block").cogroup(close.groupBy("share", "block"))
    return grouped.applyInPandas(rank, "ip_num long, page long, score double")
