"""People, cohorts, revenue, sessions and sort orders on small hand-made rows (all names and addresses are made up)."""

import datetime as dt

import pytest

from leadlytics.config import DEFAULT_CONFIG as CFG
from leadlytics.operators import ingest, lists, people, scoring
from leadlytics.sources import schemas as S

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_links_carry_on_through_codes_and_emails(spark):
    rows = [(1, "a", "x@x.example"), (2, "b", "x@x.example"), (3, "b", None), (4, None, CFG.anonymous_email),
            (5, " ", CFG.anonymous_email), (6, "", "")]
    leads = spark.createDataFrame(rows, "lead_id long, user_code string, email string")
    got = {r.lead_id: (r.person_id, r.n_leads) for r in people.link_people(leads, CFG).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_a_long_chain_is_one_person(spark):
    """Leads 2i and 2i+1 share a code, leads 2i+1 and 2i+2 an email."""
    rows = [(i, f"c{i // 2}", f"e{(i + 1) // 2}@x.example") for i in range(60)]
    leads = spark.createDataFrame(rows[::-1], "lead_id long, user_code string, email string")
    assert {(r.person_id, r.n_leads) for r in people.link_people(leads, CFG).collect()} == {(0, 60)}


def test_no_leads_are_no_people(spark):
    leads = spark.createDataFrame([], "lead_id long, user_code string, email string")
    assert people.link_people(leads, CFG).collect() == []


def test_refunds_and_unknown_payments(spark):
    charges = spark.createDataFrame(
        [(1, T0, 7, 500, "eur "), (1, T0, 7, 500, "eur "), (2, T0, 7, -200, "EUR"), (3, T0, None, 50, ""), (4, T0, 9, None, "EUR"),
         (5, dt.datetime(2024, 1, 31, 20, 0), 7, 10, "EUR")], S.ADDON_CHARGES)
    purchases = spark.createDataFrame([(7, T0, "8.8.8.8", " Themes ", None, None, None)], S.ADDON_PURCHASES)
    got = {(r.month.month, r.addon_type, r.currency): tuple(r)[3:] for r in people.addon_revenue(charges, purchases, CFG).collect()}
    assert got == {(1, "Themes", "EUR"): (1, 500, 200, 300), (1, None, None): (0, 50, 0, 50), (2, "Themes", "EUR"): (1, 10, 0, 10)}


def test_retention_counts_returning_customers(spark):
    subs = spark.createDataFrame([("a", T0), ("a", at(99999)), ("b", T0)], "email string, created timestamp_ntz")
    logins = [("a", T0), ("a", at(5)), ("a", dt.datetime(2024, 3, 2)), ("b", dt.datetime(2023, 12, 1)), ("b", None)]
    sessions = spark.createDataFrame(logins, "email string, last_login timestamp_ntz")
    rows = people.retention_cohorts(subs, sessions, "2024-01", "2024-03", CFG).orderBy("month_no").collect()
    assert [(r.month_no, r.users, r.active, r.share) for r in rows] == [(0, 2, 1, 0.5), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]


def test_any_columns_in_either_direction(spark):
    leads = spark.createDataFrame([(1, "b", "10.0.0.1", ["x"]), (2, "A", "9.0.0.1", ["x", "y"]), (3, None, "bad", None), (4, "", None, []),
                                   (5, "a", "9.0.0.1", None)], "lead_id long, name string, ip string, recent array<string>")

    def ids(*by):
        return [r.lead_id for r in lists.sort_page(leads, 0, -1, by).orderBy("rank").collect()]

    assert ids(("name", "asc")) == [4, 2, 5, 1, 3]
    assert ids(("name", "desc")) == [1, 2, 5, 4, 3]
    assert ids(("ip", "desc"), ("name", "asc")) == [1, 2, 5, 4, 3]
    assert ids(("recent", "desc")) == [2, 1, 4, 3, 5]
    page = lists.sort_page(leads, 1, 2, [("name", "asc")]).orderBy("rank").collect()
    assert [(r.rank, r.lead_id) for r in page] == [(2, 2), (3, 5)]
    with pytest.raises(ValueError):
        ids(("name", "up"))


def test_exposure_ends_where_the_pair_becomes_a_lead(spark):
    def hit(seq, ip, url):
        return seq, T0, "8.8.8.8", ip, "s.example", url, "", ""

    hits = spark.createDataFrame([hit(1, "9.9.9.1", "/home"), hit(5, "9.9.9.1", "/signup"), hit(2, "9.9.9.2", "/signup"),
                                  hit(9, "9.9.9.3", "/signup")], S.HIT_BEACONS)
    leads = spark.createDataFrame([(3, "9.9.9.1", "s.example"), (4, "9.9.9.3", "s.example")], "lead_id long, ip string, site string")
    bots = spark.createDataFrame([], S.BOT_IPS)
    got = {r.ip: r._x0 for r in ingest.exposed_prospects(hits, leads, bots, ["/signup"], CFG).collect()}
    assert got == {"9.9.9.1": False, "9.9.9.2": True}


def _known(spark, rows):
    """Leads of (lead_id, site, has_email, converted) with no other trait."""
    other = [t for t in scoring.TRAITS if t != "has_email"]
    df = spark.createDataFrame(rows, "lead_id long, site string, has_email boolean, converted boolean")
    return df.selectExpr("*", *[f"false AS {t}" for t in other])


def test_scores_are_shares_that_lean_on_their_site(spark):
    model = scoring.train(_known(spark, [(i, "s", i % 2 == 0, i % 4 == 0) for i in range(80)]))
    new = _known(spark, [(100, "s", True, True), (101, "s", False, False), (102, "unseen", True, False)])
    got = {r.lead_id: r.score for r in scoring.score(new, model).collect()}
    assert got == pytest.approx({100: (20 + 20 * 0.25) / 60, 101: (0 + 20 * 0.25) / 60, 102: 0.25})
    quality = scoring.ranking_quality(scoring.score(new, model)).first()
    assert (quality.customers, quality.others, quality.quality) == (1, 2, 1.0)


@pytest.mark.parametrize("rows", [[], [(1, "s", True, False), (2, "t", False, False)], [(1, "s", True, True), (2, "t", False, True)]])
def test_one_outcome_gives_equal_scores(spark, rows):
    new = _known(spark, [(5, "s", True, True), (6, "t", False, False), (7, "u", True, False)])
    scored = scoring.score(new, scoring.train(_known(spark, rows)))
    assert len({r.score for r in scored.collect()}) == 1
    assert scoring.ranking_quality(scored).first().quality == 0.5


def test_traits_look_only_at_lower_positions(spark):
    leads = spark.createDataFrame([(10, "s", "9.9.9.1", "a@x.example", "c", T0), (20, "s", "9.9.9.1", "a@x.example", "c", T0),
                                   (30, None, None, CFG.anonymous_email, None, T0), (40, "s", None, CFG.anonymous_email, None, T0)],
                                  "lead_id long, site string, ip string, email string, user_code string, created timestamp_ntz")
    prospects = spark.createDataFrame([("9.9.9.1", "s", 5)], "ip string, site string, first_seq long")
    uploads = spark.createDataFrame([(15, T0, "8.8.8.8", "c", "{}")], S.HISTORY_UPLOADS)
    events = spark.createDataFrame([(12, "a@x.example"), (1, CFG.anonymous_email)], "event_id long, email string")
    plans = spark.createDataFrame([(25, "a@x.example")], "id long, email string")
    rows = scoring.lead_traits(leads, prospects, uploads, events, plans, CFG).collect()
    assert {r.lead_id: [t for t in scoring.TRAITS if r[t]] for r in rows} == {
        10: ["has_email", "visited"], 20: ["has_email", "came_before", "used_product", "visited", "has_history"], 30: [], 40: []}
