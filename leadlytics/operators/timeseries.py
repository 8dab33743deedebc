"""Calendar grids, daily series and event breakdowns.

Counts are aggregated first and then joined to a generated calendar, so
zero-filling costs one small join, never a per-day query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.text import blank
from leadlytics.functions.time import (
    calendar, in_local_period, in_stored_days, local_day, local_month, months, week_of_month,
)

WEEKS = (1, 2, 3, 4, 5)


def fill_calendar(counts: DataFrame, days: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Left join counts onto a calendar, zeros where a day or month has none."""
    c = counts.withColumnRenamed(key, "_k")
    out = days.join(c, days[key] == F.col("_k"), "left").drop("_k")
    return out.select(key, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in value_cols])


def period_total(df: DataFrame, key: str, sums: Sequence[str]) -> DataFrame:
    """Append one row with a NULL key holding column sums."""
    total = df.agg(*[F.sum(c).cast(df.schema[c].dataType).alias(c) for c in sums])
    return df.unionByName(total.select(F.lit(None).cast(df.schema[key].dataType).alias(key), *sums))


def daily_counts(rows: DataFrame, ts_col: str, start: str, end: str, cfg: Config, name: str = "n",
                 day: str = "day") -> DataFrame:
    """Rows per report-clock day of an inclusive period, zero-filled."""
    off = cfg.report_offset_minutes
    counts = (rows.where(in_local_period(F.col(ts_col), start, end, off))
              .groupBy(local_day(F.col(ts_col), off).alias(day)).agg(F.count(F.lit(1)).alias(name)))
    return fill_calendar(counts, calendar(rows.sparkSession, start, end, name=day), day, [name])


def monthly_counts(rows: DataFrame, ts_col: str, first_month: str, last_month: str, cfg: Config,
                   name: str) -> DataFrame:
    """Rows per report-clock month, zero-filled."""
    off = cfg.report_offset_minutes
    grid = months(rows.sparkSession, first_month, last_month)
    counts = (rows.where(in_local_period(F.col(ts_col), f"{first_month}-01", _last_day(last_month), off))
              .groupBy(local_month(F.col(ts_col), off).alias("month")).agg(F.count(F.lit(1)).alias(name)))
    return fill_calendar(counts, grid, "month", [name])


def _last_day(month: str) -> str:
    import calendar as cal

    y, m = (int(x) for x in month.split("-"))
    return f"{y:04d}-{m:02d}-{cal.monthrange(y, m)[1]:02d}"


def cohort_grid(metrics: Sequence[tuple[str, DataFrame | None, str]], first_month: str, last_month: str,
                cfg: Config, spark=None) -> DataFrame:
    """Calendar grid: one row per (month, metric) with week-of-month counts and a total.

    ``metrics`` holds (name, rows or None, timestamp column). A metric given
    as None is switched off: its cells are NULL and its total 0. All metric
    rows are tagged and unioned, so the grid is one aggregate and one pivot.
    """
    off = cfg.report_offset_minutes
    live = [(n, df, ts) for n, df, ts in metrics if df is not None]
    spark = spark or (live[0][1].sparkSession if live else None)
    tagged = None
    for name, df, ts in live:
        part = (df.where(in_local_period(F.col(ts), f"{first_month}-01", _last_day(last_month), off))
                .select(F.lit(name).alias("metric"), to_local_col(ts, off).alias("_local")))
        tagged = part if tagged is None else tagged.unionByName(part)
    names = [n for n, _, _ in metrics]
    grid = (months(spark, first_month, last_month)
            .select("month", F.explode(F.array(*[F.lit(n) for n in names])).alias("metric")))
    if tagged is not None:
        cells = (tagged.select("metric", F.trunc("_local", "month").alias("_m"),
                               week_of_month(F.to_date("_local")).alias("_w"))
                 .groupBy("_m", "metric").pivot("_w", list(WEEKS)).count())
        for w in WEEKS:
            cells = cells.withColumnRenamed(str(w), f"_c{w}")
        cells = cells.withColumnRenamed("metric", "_metric")
        grid = grid.join(cells, (F.col("month") == F.col("_m")) & (F.col("metric") == F.col("_metric")), "left")
    else:
        for w in WEEKS:
            grid = grid.withColumn(f"_c{w}", F.lit(None).cast("long"))
    on = F.col("metric").isin([n for n, _, _ in live]) if live else F.lit(False)
    weeks = [F.when(on, F.coalesce(F.col(f"_c{w}"), F.lit(0))).cast("long").alias(f"w{w}") for w in WEEKS]
    out = grid.select("month", "metric", *weeks)
    return out.withColumn("total", F.coalesce(sum((F.coalesce(F.col(f"w{w}"), F.lit(0)) for w in WEEKS)),
                                              F.lit(0)).cast("long"))


def to_local_col(ts: str, off: int) -> Column:
    from leadlytics.functions.time import to_local

    return to_local(F.col(ts), off)


def key_events(events: DataFrame) -> DataFrame:
    """Events with both a non-empty name and a non-empty trigger place."""
    return events.where(~blank(F.col("event_name")) & ~blank(F.col("event_refer")))


def key_activity(events: DataFrame, month: str, week: int, cfg: Config) -> DataFrame:
    """Key events per name within one (local month, week-of-month) grid cell."""
    import calendar as cal

    y, m = (int(x) for x in month.split("-"))
    first = 1 + 7 * (week - 1)
    last = min(first + 6, cal.monthrange(y, m)[1]) if week < 5 else cal.monthrange(y, m)[1]
    start, end = f"{y:04d}-{m:02d}-{first:02d}", f"{y:04d}-{m:02d}-{last:02d}"
    rows = key_events(events).where(in_local_period(F.col("created_at"), start, end, cfg.report_offset_minutes))
    return rows.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))


def event_breakdown(events: DataFrame, start: str, end: str, names: Sequence[str] | None = None) -> DataFrame:
    """Events per (name, trigger place) over stored days, with a total per name."""
    rows = events.where(in_stored_days(F.col("created_at"), start, end)
                        & F.col("event_name").isNotNull() & F.col("event_refer").isNotNull())
    if names:
        rows = rows.where(F.col("event_name").isin(list(names)))
    g = rows.groupBy("event_name", "event_refer").agg(F.count(F.lit(1)).alias("events"))
    return g.withColumn("name_total", F.sum("events").over(Window.partitionBy("event_name")).cast("long"))


def event_period_compare(events: DataFrame, start: str, end: str, prev_start: str, prev_end: str,
                         names: Sequence[str] | None = None) -> DataFrame:
    """Breakdown of a period beside the period before, from one scan of both."""
    cur = in_stored_days(F.col("created_at"), start, end)
    prev = in_stored_days(F.col("created_at"), prev_start, prev_end)
    rows = events.where((cur | prev) & F.col("event_name").isNotNull() & F.col("event_refer").isNotNull())
    if names:
        rows = rows.where(F.col("event_name").isin(list(names)))
    g = rows.groupBy("event_name", "event_refer").agg(F.count_if(cur).alias("current"),
                                                       F.count_if(prev).alias("previous"))
    return g.select("event_name", "event_refer", "current", "previous",
                    (F.col("current") - F.col("previous")).alias("change"),
                    F.round(F.try_divide((F.col("current") - F.col("previous")) * 100.0, F.col("previous")), 2)
                    .alias("pct"))


def subscribed_sessions(sessions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Sessions whose email has a current plan version."""
    current = subscriptions.where(F.col("current_active")).select(F.col("email").alias("_c_email"))
    return sessions.join(current, F.col("email") == F.col("_c_email"), "left_semi")


def daily_active_users(sessions: DataFrame, start: str, end: str, cfg: Config) -> DataFrame:
    """Per report-clock day: distinct users, their total seconds and seconds per user.

    A last row with a NULL day sums the daily users, the totals and the daily
    averages (a sum of averages, as the dashboard shows it).
    """
    off = cfg.report_offset_minutes
    rows = sessions.where(in_local_period(F.col("last_login"), start, end, off))
    per_user = rows.groupBy(local_day(F.col("last_login"), off).alias("day"), "email").agg(
        F.sum("session_duration").alias("_secs"))
    per_day = per_user.groupBy("day").agg(F.count(F.lit(1)).alias("users"),
                                          F.coalesce(F.sum("_secs"), F.lit(0)).alias("total_seconds"))
    filled = fill_calendar(per_day, calendar(rows.sparkSession, start, end), "day", ["users", "total_seconds"])
    daily = filled.withColumn("avg_seconds", F.coalesce(
        F.try_divide(F.col("total_seconds").cast("double"), F.col("users")), F.lit(0.0)))
    total = daily.agg(F.sum("users").cast("long").alias("users"), F.sum("total_seconds").cast("long").alias("total_seconds"),
                      F.sum("avg_seconds").alias("avg_seconds"))
    return daily.unionByName(total.select(F.lit(None).cast("date").alias("day"), "users", "total_seconds",
                                          "avg_seconds"))


def active_users_by_tier(sessions: DataFrame, subscriptions: DataFrame, plans: DataFrame, start: str,
                         end: str, cfg: Config) -> DataFrame:
    """Daily distinct users on the Free plan and on any other plan, with period sums."""
    off = cfg.report_offset_minutes
    names = plans.select(F.col("plan_id").alias("_p_id"), "plan_name")
    tiers = (subscriptions.where(F.col("current_active")).select(F.col("email").alias("_t_email"), "plan_id")
             .join(names, F.col("plan_id") == F.col("_p_id"), "left")
             .select("_t_email", F.coalesce(F.col("plan_name") == cfg.free_tier_name, F.lit(False)).alias("_free")))
    rows = (sessions.where(in_local_period(F.col("last_login"), start, end, off))
            .join(tiers, F.col("email") == F.col("_t_email"))
            .select(local_day(F.col("last_login"), off).alias("day"), "email", "_free").distinct())
    per_day = rows.groupBy("day").agg(F.count_if("_free").alias("free_users"),
                                      F.count_if(~F.col("_free")).alias("other_users"))
    filled = fill_calendar(per_day, calendar(sessions.sparkSession, start, end), "day", ["free_users", "other_users"])
    return period_total(filled, "day", ["free_users", "other_users"])


def last_login_histogram(versions: DataFrame, start: str, end: str, cfg: Config) -> DataFrame:
    """Plan versions per report-clock last-login day, zero-filled, with a total row."""
    daily = daily_counts(versions.where(F.col("last_login_date").isNotNull()), "last_login_date", start, end, cfg,
                         name="versions")
    return period_total(daily, "day", ["versions"])


def approx_page_reach(visits: DataFrame, start: str, end: str, rsd: float = 0.01) -> DataFrame:
    """Exact views and HyperLogLog++ distinct users per URL over a visitor-clock period."""
    rows = visits.where(F.col("visited_at").isNotNull() & in_stored_days(F.col("visited_at"), start, end))
    g = rows.groupBy("url").agg(F.count(F.lit(1)).alias("views"),
                                F.approx_count_distinct("user_code", rsd).alias("_u"))
    return g.select("url", "views", F.least("_u", "views").cast("long").alias("users_approx"))


def approx_daily_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact hits and HyperLogLog++ distinct visitor IPs per stored day and site."""
    rows = hits.where(F.col("ip").isNotNull() & F.col("site").isNotNull())
    g = rows.groupBy(F.to_date("received_at").alias("day"), "site").agg(
        F.count(F.lit(1)).alias("hits"), F.approx_count_distinct("ip", rsd).alias("_v"))
    return g.select("day", "site", "hits", F.least("_v", "hits").cast("long").alias("visitors_approx"))
