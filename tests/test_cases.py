"""Hand-written cases for the rules the reports depend on.

All rows are built by the tests; names, emails and addresses are made up.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlytics.config import DEFAULT_CONFIG as CFG
from leadlytics.functions.text import page_label, referrer_label
from leadlytics.functions.time import in_local_period, parse_client_time, visitor_to_utc, week_of_month
from leadlytics.operators import clean, ingest, lists, ordering, timeseries
from leadlytics.operators.ordering import global_rank, running_max_before, wrap_neighbours
from leadlytics.sources import schemas as S

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def col_list(df, column, order=None):
    rows = df.orderBy(order).collect() if order else df.collect()
    return [r[column] for r in rows]


def test_exclude_internal_drops_own_and_null_addresses(spark):
    internal = spark.createDataFrame([("10.9.9.1", "office"), ("10.9.9.2", "vpn")], S.INTERNAL_IPS)
    rows = spark.createDataFrame([(1, "10.9.9.1"), (2, "10.9.9.2"), (3, None), (4, "8.8.4.4")], "lead_id long, ip string")
    assert col_list(clean.exclude_internal(rows, internal), "lead_id") == [4]


def test_referrer_labels_match_hosts_not_lookalikes(spark):
    df = spark.createDataFrame([("https://t.co/x",), ("http://taco.example",), ("https://m.facebook.com/p",),
                                ("http://facebook.com/g",), ("https://notfacebook.com/",), (None,), ("",)], "r string")
    got = [r[0] for r in df.select(referrer_label(F.col("r"))).collect()]
    assert got == ["Twitter", "http://taco.example", "Facebook", "Facebook", "https://notfacebook.com/", None, ""]


def test_page_labels(spark):
    df = spark.createDataFrame([("https://product.example.com/",), ("https://x.example/a.php",),
                                ("https://x.example/a.php?x=1",), ("Clicked button",), ("https://x.example/dir/",)],
                               "u string")
    got = [r[0] for r in df.select(page_label(F.col("u"), CFG.home_hosts)).collect()]
    assert got == ["Home", "a", "a.php?x=1", "Clicked button", "dir"]


def test_bad_history_blobs_give_no_rows(spark):
    latest = spark.createDataFrame([("a", None), ("b", "{bad"), ("c", '{"urls":[]}'), ("d", "null"),
                                    ("e", '{"urls":[{"url":"https://x.example/","lastmodified":""}]}')],
                                   "user_code string, user_urls string")
    rows = ingest.explode_lead_history(latest).collect()
    assert [(r.user_code, r.position, r.incomplete) for r in rows] == [("e", 1, True)]


def test_visit_depth_variants(spark):
    blob = '{"urls":[' + ",".join(f'{{"url":"{u}","lastmodified":"2024/1/5 10:0:{i}"}}'
                                  for i, u in enumerate("aaba")) + "]}"
    latest = spark.createDataFrame([("u1", blob), ("u2", None)], "user_code string, user_urls string")
    depth = lists.visit_depth(latest)
    got = {r.user_code: (r.raw_depth, r.distinct_depth, r.consecutive_depth) for r in depth.collect()}
    assert got == {"u1": (4, 2, 3), "u2": (0, 0, 0)}


def test_visitor_clock_to_utc(spark):
    df = spark.createDataFrame([("+05:30",), ("-03:30",), ("-",)], "o string").withColumn(
        "t", F.lit("2024-01-05 10:00:00").cast("timestamp_ntz"))
    got = [r[0] for r in df.select(visitor_to_utc(F.col("t"), F.col("o"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 4, 30), dt.datetime(2024, 1, 5, 13, 30), None]


def test_client_time_parsing(spark):
    df = spark.createDataFrame([("2024/1/5 9:0:0",), ("2024-01-05 09:00:00",), ("0000-00-00 00:00:00",),
                                ("NaN/NaN/NaN NaN:NaN:NaN",), ("2024",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_client_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 1, 5, 9), None, None, None, None, None]


def test_local_period_boundary_and_week(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 12, 31, 18, 29, 59),), (dt.datetime(2023, 12, 31, 18, 30, 0),)],
                               "t timestamp_ntz")
    jan = df.where(in_local_period(F.col("t"), "2024-01-01", "2024-01-31", 330))
    assert [r.t for r in jan.collect()] == [dt.datetime(2023, 12, 31, 18, 30)]
    weeks = df.select(week_of_month(F.to_date(F.col("t") + F.expr("INTERVAL 330 MINUTES"))).alias("w"))
    assert [r.w for r in weeks.collect()] == [5, 1]


def test_february_week_five(spark):
    from leadlytics.operators.timeseries import cohort_grid

    rows = spark.createDataFrame([(dt.datetime(2024, 2, 28, 20, 0),), (dt.datetime(2023, 2, 27, 20, 0),)],
                                 "created timestamp_ntz")
    grid = cohort_grid([("leads", rows, "created")], "2023-02", "2024-02", CFG).collect()
    cells = {(r.month, r.metric): (r.w4, r.w5) for r in grid}
    assert cells[(dt.date(2024, 2, 1), "leads")] == (0, 1)   # 29 February 2024 is week 5
    assert cells[(dt.date(2023, 2, 1), "leads")] == (1, 0)   # 28 February 2023 ends week 4


def _hits(spark, rows):
    return spark.createDataFrame(rows, S.HIT_BEACONS)


def _posts(spark, rows):
    full = []
    for seq, when, ip, site, email, ostype in rows:
        full.append((seq, when, "8.8.8.8", "code" + str(seq), site, None, "Test Person", email, None, None, None,
                     None, ip, "signup", ostype, None))
    return spark.createDataFrame(full, S.LEAD_SUBMISSIONS)


def test_prospect_ignores_hits_after_lead(spark):
    hits = _hits(spark, [(1, ts(0), "8.8.8.8", "1.2.3.4", "Product.example.org ", "https://product.example.org/", None, None),
                         (3, ts(2), "8.8.8.8", "1.2.3.4", "product.example.org", "https://product.example.org/b", None, None)])
    posts = _posts(spark, [(2, ts(1), "1.2.3.4", "product.example.org", "a@x.example", None)])
    ranges = spark.createDataFrame([], S.IP_RANGES)
    bots = spark.createDataFrame([], S.BOT_IPS)
    leads = ingest.build_leads(posts, ranges, CFG)
    prospects = ingest.build_prospects(hits, leads, bots, ranges, CFG).collect()
    visits = ingest.build_prospect_visits(hits, leads, bots, CFG).collect()
    assert [(p.ip, p.site, p.first_seq) for p in prospects] == [("1.2.3.4", "product.example.org", 1)]
    assert [v.n_visits for v in visits] == [1]


def test_self_hosted_post_after_saas_lead_is_rejected(spark):
    posts = _posts(spark, [(1, ts(0), "1.1.1.1", "product.example.com", "A@x.example", None),
                           (2, ts(1), "1.1.1.1", "product.example.org", "a@x.example", "OS"),
                           (3, ts(2), "1.1.1.1", "product.example.org", "a@x.example", None)])
    leads = ingest.build_leads(posts, spark.createDataFrame([], S.IP_RANGES), CFG)
    assert col_list(leads, "lead_id", "lead_id") == [1, 3]


def _uploads(spark, blobs):
    return spark.createDataFrame([(seq, ts(seq), "8.8.8.8", "u1", b) for seq, b in blobs], S.HISTORY_UPLOADS)


def _blob(entries):
    return '{"urls":[' + ",".join(f'{{"url":"{u}","lastmodified":"{t}"}}' for u, t in entries) + "]}"


def test_new_page_visits_high_water_mark(spark):
    first = [("https://x.example/a", "2024/1/5 10:0:0"), ("https://x.example/b", "2024/1/5 10:0:5")]
    same_second = first + [("https://x.example/c", "2024/1/5 10:0:5")]
    uploads = _uploads(spark, [(1, _blob(first)), (2, _blob(first)), (3, _blob(same_second))])
    catalog = spark.createDataFrame([], "page_id long, url string, site string, first_user string")
    rows = ingest.new_page_visits(uploads, catalog, CFG).collect()
    assert sorted((r.upload_seq, r.position) for r in rows) == [(1, 1), (1, 2), (3, 3)]


def test_plan_versions_and_flags(spark):
    plans = spark.createDataFrame([(1, 1, "Free", 1), (2, 5, "Starter", 2), (3, 10, "Team", 3)], S.PLANS)
    changes = spark.createDataFrame(
        [(i, ts(i), "p@x.example", "P", plan, "Active", "Owner", "2024-01-01 00:00:00", "0000-00-00 00:00:00")
         for i, plan in enumerate([1, 1, 10, 5], start=1)], S.PLAN_CHANGES)
    subs = ingest.subscription_history(changes, plans).orderBy("id").collect()
    assert [(r.id, r.plan_id, r.current_active, r.upgrade_status, r.downgrade_status) for r in subs] == [
        (1, 1, False, False, False), (3, 10, False, False, False), (4, 5, True, False, True)]
    assert all(r.last_login_date is None for r in subs)


def test_sessions_pairing(spark):
    logins = spark.createDataFrame([(2, ts(2), "8.8.8.8", "u@x.example", 7, "2024-01-05 10:02:00"),
                                    (3, ts(3), "8.8.8.8", "U@x.example", 7, "2024-01-05 10:03:00")], S.LOGIN_BEACONS)
    logouts = spark.createDataFrame([(1, ts(1), "8.8.8.8", "u@x.example", 7, "2024-01-05 10:01:00"),
                                     (4, ts(4), "8.8.8.8", "u@x.example", 7, "2024-01-05 10:04:00"),
                                     (5, ts(5), "8.8.8.8", "u@x.example", 7, "2024-01-05 10:05:00")], S.LOGOUT_BEACONS)
    rows = ingest.build_sessions(logins, logouts, CFG).orderBy("id").collect()
    assert [(r.id, r.last_logout, r.session_duration) for r in rows] == [
        (2, None, None), (3, dt.datetime(2024, 1, 5, 10, 5), 120)]


def test_ip_sort_is_numeric(spark):
    leads = spark.createDataFrame([(1, "10.0.0.1"), (2, "9.0.0.1"), (3, "bad"), (4, None)], "lead_id long, ip string")
    page = lists.sort_page(leads, 0, -1).orderBy("rank").collect()
    assert [(r.rank, r.lead_id) for r in page] == [(1, 2), (2, 1), (3, 3), (4, 4)]


def test_engaged_threshold_is_strict(spark):
    def blob(n):
        return _blob([(f"https://x.example/{i}", f"2024/1/5 10:0:{i}") for i in range(n)])

    latest = spark.createDataFrame([("c10", blob(10), T0, T0), ("c11", blob(11), T0, T0)],
                                   "user_code string, user_urls string, created timestamp_ntz, updated timestamp_ntz")
    leads = spark.createDataFrame([(1, "c10"), (2, "c11")], "lead_id long, user_code string")
    out = lists.engaged_leads(leads, lists.history_summary(latest))
    assert col_list(out, "lead_id") == [2]


def test_neighbours_wrap_around(spark):
    ids = spark.createDataFrame([(1,), (4,), (9,)], "lead_id long")
    got = {r.lead_id: (r.prev, r.next) for r in wrap_neighbours(ids, "lead_id").collect()}
    assert got == {1: (4, 9), 4: (9, 1), 9: (1, 4)}
    single = spark.createDataFrame([(5,)], "lead_id long")
    assert [(r.prev, r.next) for r in wrap_neighbours(single, "lead_id").collect()] == [(5, 5)]


def test_anonymous_vs_real_shares(spark):
    leads = spark.createDataFrame([("anonymous", "anonymous@example.com"), ("Real Person", "real@x.example"),
                                   ("anonymous", "other@x.example")], "name string, email string")
    r = lists.anonymous_vs_real(leads, CFG).first()
    assert (r.total, r.anonymous, r.real, r.anonymous_pct, r.real_pct) == (3, 1, 1, 33.33, 33.33)


def test_daily_active_users_average(spark):
    sessions = spark.createDataFrame([("a@x.example", ts(0), 60), ("a@x.example", ts(5), 40), ("b@x.example", ts(6), None)],
                                     "email string, last_login timestamp_ntz, session_duration long")
    rows = timeseries.daily_active_users(sessions, "2024-01-05", "2024-01-05", CFG).collect()
    day = [r for r in rows if r.day is not None][0]
    assert (day.users, day.total_seconds, day.avg_seconds) == (2, 100, 50.0)


def test_global_rank_matches_sorted_order(spark):
    rows = [(i % 7, i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = [(r.a, r.b) for r in global_rank(df, [F.col("a").desc(), F.col("b").asc()], buckets=5).orderBy("rank").collect()]
    assert got == sorted(rows, key=lambda x: (-x[0], x[1]))


def test_running_max_before(spark):
    rows = [(i, (i * 37) % 11) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", buckets=4).collect()}
    want = {k: (max(v for kk, v in rows if kk < k) if k else None) for k, _ in rows}
    assert got == want


def test_group_positions_split_a_hot_group(spark):
    from leadlytics.operators.ordering import group_positions

    rows = [("hot", i * 3) for i in range(300)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, s int")
    got = {(r.k, r.s): r.position for r in group_positions(df, ["k"], "s", buckets=6).collect()}
    want = {("hot", i * 3): i + 1 for i in range(300)}
    want.update({("cold", i): i + 1 for i in range(7)})
    assert got == want


def test_read_beacons_uses_the_log_schema(spark):
    from conftest import data_dir
    from leadlytics.sources.landed import read_beacons

    hits = read_beacons(spark, f"{data_dir()}/sf0.001", "hit_beacons")
    assert hits.schema == S.HIT_BEACONS
    with pytest.raises(KeyError):
        read_beacons(spark, f"{data_dir()}/sf0.001", "plans")


def test_ranges_of_any_width_and_within_each_other(spark):
    """The narrowest range counts; of equally wide ones the lowest."""
    def number(ip: str) -> int:
        a, b, c, d = map(int, ip.split("."))
        return a * 2**24 + b * 2**16 + c * 2**8 + d

    ranges = [(1, "9.0.0.0", "9.255.255.255", "US"), (2, "9.7.0.0", "9.7.0.255", "DE"), (3, "9.7.0.128", "9.8.0.10", "FR"),
              (4, "9.7.0.4", "9.7.0.5", "NL"), (5, "9.7.0.5", "9.7.0.6", "BE")]
    table = spark.createDataFrame([(i, number(lo), number(hi), land) for i, lo, hi, land in ranges],
                                  "range_id long, ip_from_num long, ip_to_num long, country string")
    expected = {"9.7.0.5": ("NL", 4), "9.7.0.6": ("BE", 3), "9.7.0.200": ("DE", 3), "9.8.0.10": ("FR", 2), "9.8.0.11": ("US", 1),
                "9.255.255.255": ("US", 1), "10.0.0.0": (None, 0), "9.7.0": (None, 0), None: (None, 0)}
    visitors = spark.createDataFrame([(ip, "old") for ip in [*expected, "9.7.0.5"]], "ip string, country string")
    found = clean.attach_geo(visitors, "ip", table, ("country",)).collect()
    assert len(found) == len(expected) + 1 and {r["ip"]: r["country"] for r in found} == {ip: land for ip, (land, _) in expected.items()}
    assert {r["ip"]: r["n_ranges"] for r in clean.locate(visitors, "ip", table).collect()} == {ip: n for ip, (_, n) in expected.items()}


def test_last_known_values_cross_stretches(spark):
    """One busy key and one with a single row, over stretches without any value."""
    rows = [("busy", k, k if k % 17 == 3 else None) for k in range(200)] + [("rare", 150, None)]
    df = spark.createDataFrame(rows, "key string, seq long, value long")
    for inclusive in (True, False):
        found = ordering.last_known(df, ["key"], "seq", "value", "known", F.expr("seq DIV 7"), inclusive)
        expected, last = {}, None
        for key, seq, value in rows[:200]:
            before, last = last, value if value is not None else last
            expected[key, seq] = last if inclusive else before
        assert {(r["key"], r["seq"]): r["known"] for r in found.collect()} == expected | {("rare", 150): None}
