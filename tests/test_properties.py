"""Property tests: operators against small row-at-a-time models of the same rules.

Inputs are generated; addresses and emails are made up for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadlytics.config import DEFAULT_CONFIG as CFG
from leadlytics.operators import ingest
from leadlytics.sources import schemas as S

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def at(i: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=i)


# Slicing ------------------------------------------------------------------

def slice_model(path, a, b):
    i = path.index(a) + 1 if a in path else 0
    j = len(path) - path[::-1].index(b) if b in path else 0
    if i == 0 or j == 0 or not i < j:
        return None
    out = path[i - 1:j]
    return out if len(out) > 1 else None


# Plan history -------------------------------------------------------------

RANK = {1: 1, 5: 2, 10: 3, 13: 0}


def history_model(posts):
    out = {}
    by_email = {}
    for seq, email, plan in sorted(posts):
        by_email.setdefault(email, []).append((seq, plan))
    for email, rows in by_email.items():
        versions = [rows[0]] + [r for prev, r in zip(rows, rows[1:]) if r[1] != prev[1]]
        for k, (seq, plan) in enumerate(versions):
            current = k == len(versions) - 1
            up = down = False
            if current and k > 0:
                prev_rank, rank = RANK.get(versions[k - 1][1], 0), RANK.get(plan, 0)
                up, down = rank > prev_rank, rank <= prev_rank
            out[seq] = (plan, current, up, down)
    return out


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a@x.example", "b@x.example"]), st.sampled_from([1, 5, 10, 13, 99])),
                min_size=1, max_size=10))
def test_plan_history_matches_model(spark, posts):
    rows = [(i + 1, at(i), email, "N", plan, "Active", "Owner", "2024-01-01 00:00:00", None)
            for i, (email, plan) in enumerate(posts)]
    plans = spark.createDataFrame([(i, p, f"P{p}", r) for i, (p, r) in enumerate(RANK.items())], S.PLANS)
    got = {r.id: (r.plan_id, r.current_active, r.upgrade_status, r.downgrade_status)
           for r in ingest.subscription_history(spark.createDataFrame(rows, S.PLAN_CHANGES), plans).collect()}
    assert got == history_model([(i + 1, e, p) for i, (e, p) in enumerate(posts)])


# Sessions -----------------------------------------------------------------

def sessions_model(events):
    sessions = {}
    for seq, kind, user in sorted(events):
        if kind == "login":
            sessions[seq] = (user, None)
    for seq, kind, user in sorted(events):
        if kind == "logout":
            earlier = [s for s, (u, _) in sessions.items() if u == user and s < seq]
            if earlier:
                target = max(earlier)
                sessions[target] = (user, seq)
    return {s: out for s, (_, out) in sessions.items()}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["login", "logout"]), st.sampled_from([1, 2])), min_size=1, max_size=12))
def test_sessions_match_model(spark, feed):
    logins = [(i + 1, at(i), "8.8.8.8", f"u{u}@x.example", u, at(i).strftime("%Y-%m-%d %H:%M:%S"))
              for i, (k, u) in enumerate(feed) if k == "login"]
    logouts = [(i + 1, at(i), "8.8.8.8", f"u{u}@x.example", u, at(i).strftime("%Y-%m-%d %H:%M:%S"))
               for i, (k, u) in enumerate(feed) if k == "logout"]
    got = {r.id: r.last_logout for r in ingest.build_sessions(
        spark.createDataFrame(logins, S.LOGIN_BEACONS), spark.createDataFrame(logouts, S.LOGOUT_BEACONS), CFG).collect()}
    want = {s: (at(out - 1) if out else None) for s, out in sessions_model(
        [(i + 1, k, u) for i, (k, u) in enumerate(feed)]).items()}
    assert got == want


# Incremental page visits --------------------------------------------------

def visits_model(uploads):
    mark, out = None, set()
    for seq, entries in sorted(uploads):
        valid = [(t, pos) for pos, t in enumerate(entries, start=1)]
        for t, pos in valid:
            if mark is None or (t, pos) > mark:
                out.add((seq, pos))
        for t, pos in valid:
            mark = (t, pos) if mark is None or (t, pos) > mark else mark
    return out


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 5), min_size=1, max_size=5), min_size=1, max_size=5))
def test_new_page_visits_match_model(spark, uploads):
    def blob(entries):
        return '{"urls":[' + ",".join(
            f'{{"url":"https://x.example/{k}","lastmodified":"2024/3/1 8:{m}:0"}}' for k, m in enumerate(entries)) + "]}"

    rows = [(i + 1, at(i), "8.8.8.8", "u1", blob(e)) for i, e in enumerate(uploads)]
    catalog = spark.createDataFrame([], "page_id long, url string, site string, first_user string")
    got = {(r.upload_seq, r.position) for r in
           ingest.new_page_visits(spark.createDataFrame(rows, S.HISTORY_UPLOADS), catalog, CFG).collect()}
    assert got == visits_model([(i + 1, e) for i, e in enumerate(uploads)])


# Lead admission -----------------------------------------------------------

@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["product.example.com", "product.example.org", "app.product.example.com"]),
                          st.sampled_from(["os", "OS", None, "saas"]), st.sampled_from(["a@x.example", None])),
                min_size=1, max_size=8))
def test_lead_admission_matches_model(spark, posts):
    rows = [(i + 1, at(i), "8.8.8.8", f"c{i}", site, None, "N", email, None, None, None, None, "1.1.1.1", "signup",
             ostype, None) for i, (site, ostype, email) in enumerate(posts)]
    got = {r.lead_id for r in ingest.build_leads(spark.createDataFrame(rows, S.LEAD_SUBMISSIONS),
                                                 spark.createDataFrame([], S.IP_RANGES), CFG).collect()}
    want = set()
    for i, (site, ostype, email) in enumerate(posts):
        earlier_saas = any(e == email and email is not None and "product.example.com" in s
                           for s, _, e in posts[:i])
        if not ((ostype or "").lower() == "os" and earlier_saas):
            want.add(i + 1)
    assert got == want
