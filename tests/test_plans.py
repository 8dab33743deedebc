"""Plan checks: what the optimiser is given stays distributed and prunable."""

import pytest

from conftest import data_dir
from leadlytics.plans import reports

RUNS_ON_BUILD = {"full_refresh", "cohort_report", "analytics_report", "funnel_report", "land_beacons", "lead_score"}
BATCH_REPORTS = sorted(n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
                       and getattr(getattr(reports, n), "__module__", "") == reports.__name__
                       and not n.startswith("stream_") and n not in RUNS_ON_BUILD)


def explain(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_cartesian_product_or_python_rows(spark, monkeypatch, name):
    monkeypatch.setattr(reports, "publish", lambda report, _: report)  # look at the report's own plan, not its stored rows
    text = explain(getattr(reports, name)(spark, f"{data_dir()}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name,column", [("key_activity", "received_at"), ("event_breakdown", "received_at"),
                                         ("daily_lead_calendar", "received_at"), ("in_period", "received_at")])
def test_period_bounds_reach_the_scan(spark, name, column):
    text = explain(getattr(reports, name)(spark, f"{data_dir()}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any(f"GreaterThanOrEqual({column}" in p and f"LessThan({column}" in p for p in pushed), pushed


def test_scans_read_only_needed_columns(spark):
    text = explain(reports.key_activity(spark, f"{data_dir()}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("email_id" not in s for s in schemas)


@pytest.mark.parametrize("table,log", [("history_summary", "history_uploads"), ("latest_history", "history_uploads")])
def test_history_is_scanned_once(spark, table, log):
    text = explain(getattr(reports._w(spark, f"{data_dir()}/sf0.001"), table))
    assert sum(line.startswith("Location") and log in line for line in text.splitlines()) == 1


@pytest.mark.parametrize("name", ["ab_signups", "landing_conversions"])
def test_exposure_scans_the_hits_once(spark, name):
    text = explain(getattr(reports, name)(spark, f"{data_dir()}/sf0.001"))
    assert sum(line.startswith("Location") and "hit_beacons" in line for line in text.splitlines()) == 1
