"""The course log: one row per page view of ``scheme://<subject>.<domain>/<teacher>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.urls import url_group, url_has_scheme, url_item


def with_course_keys(visits: DataFrame, url: str = "url") -> DataFrame:
    """Add ``subject``, ``teacher`` and the flag ``wellformed`` (URL has a scheme)."""
    return visits.select(
        "*",
        url_group(url).alias("subject"),
        url_item(url).alias("teacher"),
        url_has_scheme(url).alias("wellformed"),
    )


def course_views(visits: DataFrame, url: str = "url") -> DataFrame:
    """Well-formed views only, with ``subject`` and ``teacher``; repeated rows are kept."""
    return visits.where(url_has_scheme(url)).select(
        "*", url_group(url).alias("subject"), url_item(url).alias("teacher")
    )


def parse_course_visits(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into typed rows and malformed rows (with their raw url and a reason)."""
    keyed = with_course_keys(visits)
    typed = keyed.where("wellformed").select("visit_id", "url", "subject", "teacher", "visited_at")
    malformed = keyed.where(~F.col("wellformed")).select(
        "visit_id", "url", "visited_at", F.lit("url has no scheme").alias("reason")
    )
    return typed, malformed
