"""How single pages of the access log are doing: demand, failures, freshness and importance.

A teacher page is a subject and a teacher, read from a url after its query and fragment are cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.urls import url_group, url_has_scheme, url_item
from logtally.operators.layout import stored
from logtally.operators.previous import latest_before
from logtally.plans.access import LOG, read_access
from logtally.plans.courses import LOG as VISITS
from logtally.sources.access_log import field
from logtally.sources.tables import read_table

__all__ = ["last_view_before_request", "most_requested_urls", "failed_requests_by_page", "teacher_importance"]


def without_query(url: Column | str) -> Column:
    """The url up to its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def teacher_pages(rows: DataFrame, url: str) -> DataFrame:
    """Rows whose url names a teacher page, with its ``subject`` and ``teacher`` in place of the url."""
    rows = rows.withColumn(url, without_query(url)).where(url_has_scheme(url))
    rows = rows.withColumns({"subject": url_group(url), "teacher": url_item(url)})
    return rows.where("subject != '' and teacher != ''").drop(url)


def last_view_before_request(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, visits: str | None = None
) -> DataFrame:
    """Every access request of a teacher page with the page's latest earlier view in the course log.

    ``record_id, subject, teacher, event_time, visit_id, visited_at``; the last two are null if
    nobody had viewed the page before. A view at the same time is not earlier. Of several latest
    views the highest ``visit_id`` counts. Repeated requests are kept.
    """
    none = F.lit(None)
    requests = teacher_pages(read_access(spark, tables, log).where("event_time is not null"), "request_url")
    requests = requests.select(
        "subject", "teacher", F.col("event_time").alias("at"), F.lit(0).alias("kind"), "record_id",
        none.cast("struct<visited_at:timestamp,visit_id:bigint>").alias("view"),
    )
    views = read_table(spark, VISITS, tables, visits).where("visited_at is not null").select("url", "visited_at", "visit_id")
    views = teacher_pages(views, "url").select(
        "subject", "teacher", F.col("visited_at").alias("at"), F.lit(1).alias("kind"), F.col("visit_id").alias("record_id"),
        F.struct("visited_at", "visit_id").alias("view"),
    )
    hour = F.floor(F.unix_seconds("at") / 3600)
    found = latest_before(requests.union(views), ["subject", "teacher"], hour, ["at", "kind", "record_id"], "view", "latest")
    return found.where("kind = 0").select(
        "record_id", "subject", "teacher", F.col("at").alias("event_time"), "latest.visit_id", "latest.visited_at"
    )


# Urls that the summary tracks at most. A count is then off by at most 3.5 / 65536 of all rows, about 0.005%.
URLS_TRACKED = 49_000


def most_requested_urls(
    spark: SparkSession, tables: str | None = None, *, log: str | None = None, share: float = 0.001, tracked: int = URLS_TRACKED
) -> DataFrame:
    """Urls that draw at least ``share`` of all requests, with their estimated number: ``url, hits_est``, highest first.

    None that draws this much is missed, and none with less than half of it is listed; ``share`` may not
    be below 0.001. Memory does not grow with the number of different urls: each task keeps a summary of
    ``tracked`` frequent ones, and the summaries are merged. Estimates are off by at most 0.01% of
    all requests, and exact while the log has no more different urls than are tracked.
    """
    if share < 0.001:
        raise ValueError("share must be at least 0.001")
    url = field(F.col("line"), 3)
    rows = read_table(spark, LOG, tables, log).select(url.alias("url")).where("url != ''")
    most = round(1 / share) + 24  # so many urls can reach the share, and a few more by the error
    top = rows.agg(F.expr(f"approx_top_k(url, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    found = top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.75 * share * F.col("n"))
    return found.select(F.col("t.item").alias("url"), F.col("t.count").alias("hits_est")).orderBy(F.desc("hits_est"))


def failed_requests_by_page(spark: SparkSession, tables: str | None = None, *, log: str | None = None) -> DataFrame:
    """Requests and failures of every page: ``page, requests, client_errors, server_errors, error_share``.

    A page is a url without query and fragment. Rows without a three-digit status are left out.
    """
    line = F.col("line")
    rows = read_table(spark, LOG, tables, log).select(without_query(field(line, 3)).alias("page"), field(line, 4).alias("status"))
    rows = rows.where(F.col("status").rlike(r"^[0-9]{3}\z"))
    kind = F.substring("status", 1, 1)
    found = rows.groupBy("page").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(kind == "4").alias("client_errors"), F.count_if(kind == "5").alias("server_errors")
    )
    return found.withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def client_moves(spark: SparkSession, tables: str | None = None, log: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All teacher pages requested (``page``), and how often clients moved between two of them (``source, page, moves``).

    A move is two successive requests of one client for different pages; redelivered rows count once.
    """
    rows = read_access(spark, tables, log).where("event_time is not null").select("record_id", "ip_num", "event_time", "request_url")
    rows = teacher_pages(rows.dropDuplicates(["record_id"]), "request_url")
    rows = rows.select("ip_num", "event_time", "record_id", F.struct("subject", "teacher").alias("page"))
    day = F.floor(F.unix_seconds("event_time") / 86400)
    rows = latest_before(rows, ["ip_num"], day, ["event_time", "record_id"], "page", "source")
    moves = stored(rows.groupBy("source", "page").agg(F.count(F.lit(1)).alias("moves")))
    return stored(moves.select("page").distinct()), moves.where("source != page")


def teacher_importance(
    spark: SparkSession,
    tables: str | None = None,
    *,
    log: str | None = None,
    follow: float = 0.85,
    error: float = 1e-5,
    steps: int = 200,
) -> DataFrame:
    """How important each teacher page is by the way clients move: ``subject, teacher, importance``; all add up to 1.

    It is the page's share of an endless walk. With the chance ``follow`` the next page is one that
    clients moved to from here, as often as they did; otherwise, and where no move leads on, it is any
    page. Shares are passed along the moves until none changes by more than ``error`` of itself.
    """
    pages, moves = client_moves(spark, tables, log)
    count = pages.count()
    leaving = moves.groupBy("source").agg(F.sum("moves").alias("all"))
    chances = stored(moves.join(leaving, "source").select("source", "page", (F.col("moves") / F.col("all")).alias("chance")))
    ends = leaving.select(F.col("source").alias("page"), F.lit(True).alias("leads"))
    pages = stored(pages.join(ends, "page", "left").select("page", F.coalesce("leads", F.lit(False)).alias("leads")))
    share = pages.withColumns({"importance": F.lit(1 / max(count, 1)), "change": F.lit(1.0)})
    for _ in range(steps if count else 0):
        stuck, change = share.agg(F.sum(F.when(~F.col("leads"), F.col("importance"))), F.max("change")).first()
        if change <= error * (1 - follow):
            break
        passed = chances.join(share.select(F.col("page").alias("source"), "importance"), "source")
        passed = passed.groupBy("page").agg(F.sum(F.col("importance") * F.col("chance")).alias("passed"))
        new = follow * F.coalesce("passed", F.lit(0.0)) + (1 - follow + follow * (stuck or 0.0)) / count
        share = share.join(passed, "page", "left").withColumn("new", new)
        share = stored(share.select("page", "leads", F.col("new").alias("importance"), (F.abs(F.col("new") - F.col("importance")) / F.col("new")).alias("change")))
    return share.select("page.subject", "page.teacher", "importance")
