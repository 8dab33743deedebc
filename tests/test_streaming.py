"""Streaming jobs end equal to their batch twins over several micro-batches and a restart.

The landed logs are split by seq into part files; the first run sees only the
first half, the second run (same output folder, same checkpoints) the rest.
"""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from leadlytics.plans import reports
from leadlytics.sources.landed import read_table
from leadlytics.sources.schemas import LOG_SCHEMAS, REFERENCE_SCHEMAS
from leadlytics.streaming import jobs

PARTS = 4


def land_in_parts(spark, source: str, target: str, parts: range) -> None:
    """Append the given seq-ordered parts of each log to its landing folder, one file per part."""
    for name in LOG_SCHEMAS:
        df = read_table(spark, source, name)
        bounds = df.approxQuantile("seq", [i / PARTS for i in range(1, PARTS)], 0.0)
        part = F.lit(0)
        for b in bounds:
            part = part + (F.col("seq") > b).cast("int")
        tagged = df.withColumn("_part", part)
        for p in parts:
            rows = tagged.where(F.col("_part") == p).drop("_part")
            rows.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
    for name in REFERENCE_SCHEMAS:
        read_table(spark, source, name).coalesce(1).write.mode("ignore").parquet(f"{target}/{name}.parquet")


TWINS = {
    "stream_events": (jobs.stream_events, reports.build_events, ["event_id", "email", "event_name", "event_refer", "created_at"]),
    "stream_page_visits": (jobs.stream_page_visits, reports.new_page_visits,
                           ["user_code", "upload_seq", "position", "url", "visited_at"]),
    "stream_subscriptions": (jobs.stream_subscriptions, reports.subscription_history,
                             ["id", "email", "plan_id", "current_active", "upgrade_status", "downgrade_status"]),
    "stream_sessions": (jobs.stream_sessions, reports.build_sessions,
                        ["id", "email", "osuser_id", "last_login", "last_logout", "session_duration"]),
    "stream_visitors": (jobs.stream_visitors, reports.build_prospects,
                        ["ip", "site", "first_seq", "url", "referrer", "created"]),
}


def _event_counts(spark, source):
    return (reports.build_events(spark, source).where("event_name IS NOT NULL AND event_refer IS NOT NULL")
            .groupBy(F.to_date("created_at").alias("day"), "event_name", "event_refer").agg(F.count("*").alias("events")))


TWINS["stream_event_counts"] = (jobs.stream_event_counts, _event_counts, ["day", "event_name", "event_refer", "events"])


@pytest.mark.parametrize("name", sorted(TWINS))
def test_stream_equals_batch_across_batches_and_restart(spark, scratch, name):
    run, batch, cols = TWINS[name]
    source = f"{data_dir()}/sf0.001"
    landed, out = f"{scratch}/landed", f"{scratch}/out"
    land_in_parts(spark, source, landed, range(0, PARTS // 2))
    run(spark, landed, out, max_files=1)
    land_in_parts(spark, source, landed, range(PARTS // 2, PARTS))
    final = run(spark, landed, out, max_files=1).select(*cols)
    _, got = spark_rows(final)
    _, want = spark_rows(batch(spark, source).select(*cols))
    assert got == want


def test_live_daily_counts_equal_daily_leads(spark, scratch):
    source = f"{data_dir()}/sf0.001"
    landed, out = f"{scratch}/landed", f"{scratch}/out"
    land_in_parts(spark, source, landed, range(PARTS))
    got = jobs.stream_daily_counts(spark, landed, out, max_files=1)
    leads = reports._w(spark, source).external_leads
    from leadlytics.functions.time import local_day

    want = leads.groupBy(local_day(F.col("created"), 330).alias("day"), "site").agg(F.count(F.lit(1)).alias("leads"))
    assert spark_rows(got.select("day", "site", "leads"))[1] == spark_rows(want)[1]


def test_streamed_payments_and_leads_equal_batch(spark, scratch):
    source = f"{data_dir()}/sf0.001"
    landed = f"{scratch}/landed"
    land_in_parts(spark, source, landed, range(PARTS))
    events_out, visitors_out = f"{scratch}/events", f"{scratch}/visitors"
    jobs.stream_events(spark, landed, events_out, max_files=2)
    payments = jobs.streamed_payments(spark, events_out)
    cols = ["payment_id", "buyer_name", "buyer_email", "addon_type", "payment_on"]
    assert spark_rows(payments.select(*cols))[1] == spark_rows(reports.build_payments(spark, source).select(*cols))[1]
    jobs.stream_visitors(spark, landed, visitors_out, max_files=2)
    leads = jobs.streamed_leads(spark, visitors_out, read_table(spark, source, "ip_ranges"))
    batch = reports.build_leads(spark, source)
    assert spark_rows(leads.select(*batch.columns))[1] == spark_rows(batch)[1]


def test_old_events_and_redeliveries_after_a_restart(spark, scratch):
    """Rows far older than the newest stored one are kept, and repeated ones appear once."""
    import datetime as dt

    landed, out = f"{scratch}/late", f"{scratch}/late-out"
    at = [dt.datetime(2024, 3, d) for d in (1, 21)] + [dt.datetime(2024, 1, 20), dt.datetime(2024, 3, 22)]

    def land(part: str, seqs: list[int]) -> None:
        events = [(i, at[i - 1], "203.0.113.9", "a@example.com", "Save", "menu") for i in seqs]
        buys = [(i, at[i - 1], "203.0.113.9", "pack", None, "Ann", "a@example.com") for i in seqs]
        for name, rows in (("product_events", events), ("addon_purchases", buys)):
            schema = jobs.LOG_SCHEMAS[name]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{landed}/{name}.parquet")

    land("first", [1, 2])
    jobs.stream_events(spark, landed, out)
    land("second", [3, 4, 1])
    events = jobs.stream_events(spark, landed, out)
    assert sorted(r["event_id"] for r in events.collect()) == [1, 2, 3, 4]
    assert sorted(r["payment_id"] for r in jobs.streamed_payments(spark, out).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("cuts", [(), (2,), (1, 3)])
def test_late_leads_are_judged_by_all_rows_of_the_log(spark, scratch, cuts):
    """A post from a private address is not counted, but it moves the limit for later ones."""
    import datetime as dt

    landed, out = f"{scratch}/private", f"{scratch}/private-out"
    schema = LOG_SCHEMAS["lead_submissions"]
    posts = [("192.168.0.4", dt.datetime(2024, 3, 20, 12, 0, 0, 500_000)), ("203.0.113.9", dt.datetime(2024, 3, 1)),
             ("203.0.113.9", dt.datetime(2024, 3, 13, 12, 0, 0, 400_000)), ("203.0.113.9", dt.datetime(2024, 3, 13, 12, 0, 0, 600_000))]
    for name in REFERENCE_SCHEMAS:
        read_table(spark, f"{data_dir()}/sf0.001", name).coalesce(1).write.parquet(f"{landed}/{name}.parquet")
    for start, end in zip((0, *cuts), (*cuts, 4)):
        rows = [{"seq": k, "received_at": at, "remote_ip": ip, "domain": "product.example.com", "loc": "203.0.113.9"}
                for k, (ip, at) in list(enumerate(posts))[start:end]]
        spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).coalesce(1).write.mode(
            "append").parquet(f"{landed}/lead_submissions.parquet")
        found = jobs.stream_daily_counts(spark, landed, out)
    assert [tuple(r) for r in found.collect()] == [(dt.date(2024, 3, 13), "product.example.com", 1)]


def test_a_batch_writes_only_the_keys_it_touches(spark, scratch):
    """A later post of one email, out of order and delivered twice, changes the history of that email alone."""
    import datetime as dt

    landed, out = f"{scratch}/plans", f"{scratch}/plans-out"
    schema = LOG_SCHEMAS["plan_changes"]
    read_table(spark, f"{data_dir()}/sf0.001", "plans").coalesce(1).write.parquet(f"{landed}/plans.parquet")

    def land(posts):
        rows = [(seq, dt.datetime(2024, 1, 1, 0, 0, seq), email, f"name {seq}", plan, "Active", "Owner", None, None) for seq, email, plan in posts]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{landed}/plan_changes.parquet")
        return jobs.stream_subscriptions(spark, landed, out)

    land([(1, "a@example.com", 1), (4, "a@example.com", 5), (2, "b@example.com", 5), (5, None, 5)])
    found = land([(3, "A@example.com ", 12), (4, "a@example.com", 5)])
    columns = ["id", "email", "name", "plan_id", "current_active", "upgrade_status", "downgrade_status"]
    whole = jobs.ingest.subscription_history(read_table(spark, landed, "plan_changes").dropDuplicates(["seq"]), read_table(spark, landed, "plans"))
    assert spark_rows(found.select(*columns))[1] == spark_rows(whole.select(*columns))[1] and found.count() == 4
    batches = spark.read.parquet(f"{out}/subscriptions/batch=1/*")
    assert {r["email"] for r in batches.collect()} == {"a@example.com"}
