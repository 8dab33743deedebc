"""Jobs and sinks: resumable refresh, incremental visits, exact round trips of the downloads."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from leadlytics.operators import ingest
from leadlytics.plans import jobs, reports
from leadlytics.plans.warehouse import RefreshedWarehouse, Warehouse
from leadlytics.sources.schemas import HISTORY_UPLOADS
from leadlytics.sources.sinks import upsert, write_json


def test_full_refresh_matches_tables_and_resumes(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    out = f"{scratch}/refresh"
    first = {r.table: (r.rows, r.path) for r in jobs.full_refresh(spark, root, out).collect()}
    again = {r.table: (r.rows, r.path) for r in jobs.full_refresh(spark, root, out).collect()}
    assert first == again  # the second run reuses every committed table
    w = Warehouse(spark, root)
    assert spark_rows(spark.read.parquet(first["sessions"][1]))[1] == spark_rows(w.sessions)[1]
    assert first["leads"][0] == w.leads.count()


def test_append_visits_resumes_from_marks(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    w = Warehouse(spark, root)
    uploads = w.upload_log
    cut = uploads.approxQuantile("seq", [0.5], 0.0)[0]
    early = uploads.where(F.col("seq") <= cut)
    table = f"{scratch}/visits"
    ingest.append_page_visits(early, None, w.page_catalog, w.cfg).write.parquet(f"{table}/batch=a")
    stored = spark.read.parquet(table).drop("batch")
    more = ingest.append_page_visits(uploads, stored, w.page_catalog, w.cfg)
    more.write.parquet(f"{table}/batch=b")
    again = ingest.append_page_visits(uploads, spark.read.parquet(table).drop("batch"), w.page_catalog, w.cfg)
    assert again.count() == 0
    assert spark_rows(spark.read.parquet(table).drop("batch"))[1] == spark_rows(w.new_page_visits)[1]


def test_upsert_keeps_newest(spark):
    current = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "k string, v long, s string")
    changes = spark.createDataFrame([("a", 2, "new"), ("c", 1, "add")], "k string, v long, s string")
    got = sorted((r.k, r.s) for r in upsert(current, changes, ["k"], "v").collect())
    assert got == [("a", "new"), ("b", "keep"), ("c", "add")]


def test_json_rows_round_trip(spark, scratch):
    df = reports.path_frequency(spark, f"{data_dir()}/sf0.01")
    write_json(df, f"{scratch}/paths")
    back = spark.read.schema(df.schema).json(f"{scratch}/paths")
    assert spark_rows(back)[1] == spark_rows(df)[1]


def test_landing_quarantines_bad_rows(spark, scratch):
    bad = spark.createDataFrame([(1, None, "8.8.8.8", "u1", "{}")], HISTORY_UPLOADS)
    from leadlytics.operators.landing import quarantine

    rows = quarantine("history_uploads", bad).collect()
    assert [(r.log, r.reason) for r in rows] == [("history_uploads", "missing received_at")]
    counts = {r.log: r for r in jobs.land_logs(spark, f"{data_dir()}/sf0.001", f"{scratch}/landed").collect()}
    assert counts["hit_beacons"].rows - counts["hit_beacons"].redelivered == (
        counts["hit_beacons"].private + counts["hit_beacons"].accepted)
    landed = spark.read.parquet(f"{scratch}/landed/hit_beacons.parquet")
    assert "day" in landed.columns


def test_append_visits_job_is_idempotent(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    table = f"{scratch}/visit_table"
    first = jobs.append_visits(spark, root, table).count()
    second = jobs.append_visits(spark, root, table).count()
    assert first == second == Warehouse(spark, root).new_page_visits.count()


def test_landing_loses_no_row(spark, scratch):
    """Written and quarantined rows are the accepted ones, and builders give the same from the cleaned logs."""
    root, landed = f"{data_dir()}/sf0.001", f"{scratch}/lossless"
    counts = {r["log"]: r["accepted"] for r in jobs.land_logs(spark, root, landed).collect()}
    refused = {r["log"]: r["count"] for r in spark.read.parquet(f"{landed}/quarantine").groupBy("log").count().collect()}
    for name, accepted in counts.items():
        assert spark.read.parquet(f"{landed}/{name}.parquet").count() + refused.get(name, 0) == accepted, name
    for name in ("plans", "bot_ips", "ip_ranges", "internal_ips"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{landed}/{name}.parquet")
    for name in ("build_events", "build_sessions", "build_payments", "build_leads", "subscription_history", "build_prospects"):
        raw, clean = (getattr(reports, name)(spark, folder) for folder in (root, landed))
        assert spark_rows(raw)[1] == spark_rows(clean.select(*raw.columns))[1], name


def test_reports_read_refreshed_tables(spark, scratch):
    """Reports over a finished refresh equal those over the logs, and scan no log."""
    root = f"{data_dir()}/sf0.001"
    kept = RefreshedWarehouse(spark, root, jobs.full_refresh(spark, root, f"{scratch}/refresh"))
    for name in ("cohort_grid", "lead_list", "page_popularity", "retention_cohorts"):
        assert spark_rows(getattr(reports, name)(spark, kept))[1] == spark_rows(getattr(reports, name)(spark, root))[1], name
    for table in (reports.cohort_grid(spark, kept), kept.history_summary, kept.page_visits, kept.current_stamped):
        assert not [f for f in table.inputFiles() if "_beacons.parquet" in f or "_uploads.parquet" in f or "_submissions" in f]


def test_visits_are_not_appended_to_an_unreadable_table(spark, scratch):
    table = f"{scratch}/broken-visits"
    spark.createDataFrame([("no table",)], "value string").write.text(f"{table}/batch=1")
    with pytest.raises(Exception, match="(?i)footer"):
        jobs.append_visits(spark, f"{data_dir()}/sf0.001", table)
