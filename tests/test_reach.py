"""Estimated reach from stored days against exact counts over the visits."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from leadlytics.operators import reach
from leadlytics.plans import jobs, reports
from leadlytics.plans.warehouse import Warehouse


def close(found, exact):
    return abs(found - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_rolling_reach_counts_a_returning_user_once(spark):
    day = dt.datetime(2024, 1, 1, 12)
    rows = [("a", f"u{i}", day + dt.timedelta(days=d)) for i in range(3000) for d in (-1, 5, 6) if (i + d) % 2]
    rows += [("a", "late", day + dt.timedelta(days=36)), ("b", None, day), ("b", "u1", None)]
    days = reach.page_days(spark.createDataFrame(rows, "url string, user_code string, visited_at timestamp_ntz"))
    got = {(r["url"], r["day"].isoformat()): (r["views"], r["users_7"], r["users_30"])
           for r in reach.rolling_reach(days, "2024-01-01", "2024-12-31", {"users_7": 7, "users_30": 30}).collect()}
    exact = {("a", "2024-01-06"): (1500, 1500, 1500), ("a", "2024-01-07"): (1500, 3000, 3000),
             ("a", "2024-02-06"): (1, 1, 1), ("b", "2024-01-01"): (1, 0, 0)}
    assert got.keys() == exact.keys()
    for key, (views, *users) in exact.items():
        assert got[key][0] == views and all(map(close, got[key][1:], users)), (key, got[key])


def test_periods_match_the_visits(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    visits = Warehouse(spark, root).page_visits.where(F.year("visited_at") == 2024)
    seen = {}
    for r in visits.select("url", "user_code", F.to_date("visited_at").alias("day")).collect():
        seen.setdefault(r["url"], {}).setdefault(r["day"], []).append(r["user_code"])
    earlier = Warehouse(spark, root).page_visits.where(F.year("visited_at") < 2024).count()
    rows = reports.rolling_page_reach(spark, root).collect()
    assert {(r["url"], r["day"]) for r in rows} == {(url, day) for url, days in seen.items() for day in days}
    for r in rows:
        days = seen[r["url"]]
        assert r["views"] == len(days[r["day"]])
        if earlier == 0 or r["day"] > dt.date(2024, 1, 30):
            for name, length in (("users_7", 7), ("users_30", 30)):
                users = {u for k in range(length) for u in days.get(r["day"] - dt.timedelta(days=k), ()) if u is not None}
                assert close(r[name], len(users)), (r, len(users))
    stored = jobs.page_days(spark, root, scratch)
    month = {r["url"]: r["users"] for r in reach.period_reach(stored, "2024-06-01", "2024-06-30").collect()}
    for url, found in month.items():
        exact = len({u for day, users in seen[url].items() if day.month == 6 for u in users if u is not None})
        assert abs(found - exact) <= max(1, 0.02 * exact)
