"""Each report equals its DuckDB reference statement on the landed samples.

The ``odd`` copy holds nulls, repeated rows and repeated keys; sf0.001 is the
smallest regular sample.
"""

import pytest

from compare import diff, duck_connection
from conftest import data_dir
from leadlytics.plans import reports
from leadlytics.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()
# Streaming forms run real streams; they are covered against their batch twins.
BATCH = sorted(n for n in STATEMENTS if not n.startswith("stream_"))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def sample(request):
    root = f"{data_dir()}/{request.param}"
    return root, duck_connection(root)


@pytest.mark.parametrize("name", BATCH)
def test_report_matches_reference(spark, sample, name):
    root, con = sample
    problem = diff(getattr(reports, name)(spark, root), con, STATEMENTS[name])
    assert problem is None, problem


def test_page_catalog_matches_reference_apart_from_ids(spark, sample):
    from pyspark.sql import functions as F

    from leadlytics.plans.oracle import _with

    root, con = sample
    catalog = reports.build_page_catalog(spark, root)
    problem = diff(catalog.select("url", "site", "first_user"), con, _with("SELECT url, site, first_user FROM catalog"))
    assert problem is None, problem
    ids = catalog.agg(F.count("page_id").alias("n"), F.count_distinct("page_id").alias("d"),
                      F.count(F.lit(1)).alias("rows")).first()
    assert ids.n == ids.d == ids.rows


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact) and approx >= 0


def test_approximate_reach_is_within_tolerance(spark, sample):
    from pyspark.sql import functions as F

    root, _ = sample
    w = reports._w(spark, root)
    got = reports.approx_page_reach(spark, root)
    exact = (w.page_visits.where(F.col("visited_at").isNotNull() & (F.year("visited_at") == 2024))
             .groupBy("url").agg(F.count(F.lit(1)).alias("views_x"), F.count_distinct("user_code").alias("users_x")))
    rows = got.join(exact, "url", "full").collect()
    assert rows and all(r.views == r.views_x and _within(r.users_approx, r.users_x) and r.users_approx <= r.views
                        for r in rows)


def test_approximate_daily_visitors_is_within_tolerance(spark, sample):
    from pyspark.sql import functions as F

    from leadlytics.operators.ingest import non_bot_hits

    root, _ = sample
    w = reports._w(spark, root)
    exact = (non_bot_hits(w.hit_log, w.bots, w.cfg).groupBy(F.to_date("received_at").alias("day"), "site")
             .agg(F.count(F.lit(1)).alias("hits_x"), F.count_distinct("ip").alias("visitors_x")))
    rows = reports.approx_daily_visitors(spark, root).join(exact, ["day", "site"], "full").collect()
    assert rows and all(r.hits == r.hits_x and _within(r.visitors_approx, r.visitors_x) for r in rows)
