"""Joins of member accounts to the country-name table.

Codes match by exact equality: case and trailing spaces matter, and a NULL code matches
nothing. The country table is a small dimension, so Spark broadcasts it on its measured size
and the member table streams through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.aggregates import count_by
from logtally.sources.tables import read_table

__all__ = [
    "users_with_country_names",
    "users_with_country_names_left",
    "member_counts_by_country",
]

MEMBERS = "member_accounts"
COUNTRIES = "country_names"


def _inputs(spark, tables, members, countries) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, MEMBERS, tables, members), read_table(spark, COUNTRIES, tables, countries)


def users_with_country_names(
    spark: SparkSession, tables: str | None = None, *, members: str | None = None, countries: str | None = None
) -> DataFrame:
    """Members whose code is listed, with the country's name: ``id, name, con_name``."""
    people, names = _inputs(spark, tables, members, countries)
    joined = people.join(names, people["country"] == names["con_country"], "inner")
    return joined.select("id", "name", "con_name")


def users_with_country_names_left(
    spark: SparkSession, tables: str | None = None, *, members: str | None = None, countries: str | None = None
) -> DataFrame:
    """Every member with the matching country row or NULLs: ``id, name, country, con_country, con_name``."""
    people, names = _inputs(spark, tables, members, countries)
    joined = people.join(names, people["country"] == names["con_country"], "left")
    return joined.select("id", "name", "country", "con_country", "con_name")


def member_counts_by_country(
    spark: SparkSession, tables: str | None = None, *, members: str | None = None, countries: str | None = None
) -> DataFrame:
    """Members per stored code (NULL is one group), with the listed name: ``country, con_name, members``.

    Members are counted first, so the join sees one row per code instead of one per member.
    """
    people, names = _inputs(spark, tables, members, countries)
    counts = count_by(people.select("country"), "country", out="members")
    joined = counts.join(names, counts["country"] == names["con_country"], "left")
    return joined.select("country", "con_name", F.col("members"))
