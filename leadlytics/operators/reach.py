"""Distinct users per page over any period, from one stored summary per page and day.

A summary holds the day's views and a sketch of its user codes. Sketches of
several days join to that of the whole period, in which a user seen on many
days counts once. A page therefore costs one small row per day, however many
visits it has, and no report on a period reads the visits again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-two logarithm of a sketch's size: about 0.8 % standard error, and nearly exact below a thousand users.
SKETCH_BITS = 14


def page_days(visits: DataFrame) -> DataFrame:
    """``url, day, views, users`` per page and day on the visitor's clock; ``users`` is a sketch. Visits without a time are left out."""
    return (visits.where(F.col("visited_at").isNotNull()).groupBy("url", F.to_date("visited_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("user_code", F.lit(SKETCH_BITS)).alias("users")))


def period_reach(days: DataFrame, start: str, end: str) -> DataFrame:
    """Exact views and estimated distinct users per page between two days, both included."""
    return (days.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).groupBy("url")
            .agg(F.sum("views").alias("views"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))


def rolling_reach(days: DataFrame, start: str, end: str, spans: Mapping[str, int]) -> DataFrame:
    """For every page and day with views, the distinct users of the last days up to it.

    ``spans`` names a column for each number of days. Days before ``start``
    count in the first periods. A page's window holds one row per day.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_order = Window.partitionBy("url").orderBy(F.unix_date("day"))
    needed = days.where((F.col("day") > F.date_sub(first, max(spans.values()))) & (F.col("day") <= last))
    reach = needed.select("url", "day", "views", *[
        F.hll_sketch_estimate(F.hll_union_agg("users").over(in_order.rangeBetween(1 - length, 0))).alias(name)
        for name, length in spans.items()])
    return reach.where(F.col("day") >= first)
