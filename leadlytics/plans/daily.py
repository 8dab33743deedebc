"""Fact tables that grow day by day: each delivery of log rows is appended to the days its rows belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlytics.config import DEFAULT_CONFIG, Config
from leadlytics.operators import ingest
from leadlytics.plans.jobs import table_step
from leadlytics.plans.refresh import Delivery, having, refresh, stored_rows
from leadlytics.plans.warehouse import Warehouse

#: Time that decides about a row's day, and the log position it came from.
FACTS = {"build_leads": ("created", "lead_id"), "new_page_visits": ("visited_at", "upload_seq"),
         "build_events": ("created_at", "event_id"), "build_payments": ("payment_on", "payment_id")}


def stored_facts(spark: SparkSession, root: str, out: str, cfg: Config, before: int | None = None) -> dict[str, DataFrame | None]:
    """The tables as they are, or were before a delivery, with the ``day`` each row is stored under."""
    logs = Warehouse(spark, root, cfg)
    like = {"build_leads": logs.leads, "new_page_visits": logs.new_page_visits, "build_events": logs.events, "build_payments": logs.payments}
    return {name: stored_rows(spark, out, name, before, StructType(list(rows.schema)).add("day", "date")) for name, rows in like.items()}


def append_delivery(spark: SparkSession, root: str, out: str, after: int, upto: int, cfg: Config) -> None:
    """Append the facts of the log rows after one ``seq``, up to another.

    If any stored table cannot be read, this fails before anything is appended.
    """
    stored = stored_facts(spark, root, out, cfg, before=upto)
    for rows in stored.values():
        if rows is not None:
            rows.count()  # opens every file
    new = Delivery(spark, root, after, upto, cfg)

    def append(name: str, rows: DataFrame) -> DataFrame:
        return table_step(spark, out, name, upto, lambda: rows, FACTS[name][0])[0]

    leads, visits = stored["build_leads"], stored["new_page_visits"]
    fresh = append("build_leads", ingest.build_leads(ingest.without_known_customers(new.lead_log, leads, cfg), new.ip_ranges, cfg))
    pages = ingest.build_page_catalog(new.upload_log, fresh if leads is None else fresh.unionByName(leads.drop("day")), cfg).select("url", "site")
    if visits is not None:  # a page that has visits keeps its site
        known = visits.groupBy("url").agg(F.max_by("site", "upload_seq").alias("site"))
        pages = having(pages, "url", known, "left_anti").select("url", "site").unionByName(known)
        visits = visits.drop("day")
    append("new_page_visits", ingest.append_page_visits(new.upload_log, visits, pages, cfg))
    append("build_events", new.events)
    append("build_payments", new.payments)


def append_daily_facts(spark: SparkSession, root: str, out: str, upto: int | None = None, cfg: Config = DEFAULT_CONFIG) -> None:
    """Append what has landed up to some ``seq`` (by default all) and was not appended before; resumes after a stop."""
    refresh(spark, root, out, upto, cfg, append_delivery)


def day_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and day, and how many of them reached the log after a row of a later day."""
    parts = []
    for name, rows in tables.items():
        seq = FACTS[name][1]
        # One row per day: the first log position of any later day.
        later = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
        firsts = rows.groupBy(F.col("day").alias("_day")).agg(F.min(seq).alias("_first")).select("_day", F.min("_first").over(later).alias("_later"))
        parts.append(rows.join(firsts, F.col("day") == F.col("_day")).groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(seq) > F.col("_later")).alias("late_rows")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
