"""The streaming jobs.

* ``stream_events`` — stateless cleaning of product events and add-on
  payments into tables sorted by day; re-deliveries are found among the
  stored rows of the same day, so rows may arrive at any age.
* ``stream_visitors`` — first-touch prospects and lead admission; each
  micro-batch merges into versioned tables.
* ``stream_page_visits`` — per-user high-water marks kept in
  ``applyInPandasWithState``; only unseen history entries are emitted.
* ``stream_subscriptions`` and ``stream_sessions`` — plan history per email and
  login sessions per user, from what the state store holds about each key.
* ``stream_daily_counts`` — live leads per local day and site with a 7-day
  lateness bound.

All jobs take a landed root and an output folder; running a job again on the
same output folder resumes from its checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from leadlytics.config import DEFAULT_CONFIG, Config
from leadlytics.functions.text import blank
from leadlytics.functions.time import local_day, parse_client_time
from leadlytics.operators import ingest
from leadlytics.operators.clean import attach_geo, dedupe_seq, exclude_internal, gate_private
from leadlytics.operators.ordering import running_max_before
from leadlytics.sources.landed import read_log_stream, read_table
from leadlytics.sources.schemas import LOG_SCHEMAS
from leadlytics.sources.sinks import current_rows
from leadlytics.streaming.common import AppendTable, VersionedTable, batch_writer, envelope, run_to_end
from leadlytics.streaming.keyed import login_sessions, plan_versions, use_state_store, with_duration, with_plan_flags


def _event_time(df: DataFrame) -> DataFrame:
    # Watermarks need a zoned timestamp; stored times are read as UTC.
    return df.withColumn("_event_ts", F.to_utc_timestamp(F.col("received_at").cast("timestamp"), "UTC"))


# ---------------------------------------------------------------------------
# Product events and payments
# ---------------------------------------------------------------------------


EVENT_COLUMNS = ("event_id", "email", "event_name", "event_refer", "created_at")
_EVENT_TABLE = "event_id long, email string, event_name string, event_refer string, created_at timestamp_ntz, day date"
_PAYMENT_TABLE = ("payment_id long, buyer_name string, buyer_email string, addon_type string, "
                  "payment_on timestamp_ntz, day date")


def start_event_streams(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                        max_files: int | None = None):
    """Start the event and payment sinks (``availableNow``); returns the two queries.

    No row is too late: a re-delivered beacon carries its original arrival
    time, so each batch is compared with the stored rows of its own days.
    """
    day = F.to_date("received_at").alias("day")
    events = gate_private(read_log_stream(spark, root, "product_events", max_files), cfg).select(
        F.col("seq").alias("event_id"), F.lower(F.trim("email_id")).alias("email"),
        "event_name", "event_refer", F.col("received_at").alias("created_at"), day)

    def store_payments(batch: DataFrame, batch_id: int) -> None:
        checked = ingest.payment_problem(batch)
        AppendTable(out, "payments").append_unseen(checked.where(F.col("reason").isNull()).select(
            F.col("seq").alias("payment_id"), F.col("buyername").alias("buyer_name"),
            F.lower(F.trim("buyeremail")).alias("buyer_email"), "addon_type",
            F.col("received_at").alias("payment_on"), day), batch_id, "payment_id")
        AppendTable(out, "quarantine").append_unseen(checked.where(F.col("reason").isNotNull()).select(
            F.lit("addon_purchases").alias("log"), "seq", "reason", day), batch_id, "seq")

    def store_events(batch: DataFrame, batch_id: int) -> None:
        AppendTable(out, "events").append_unseen(batch, batch_id, "event_id")

    return [df.writeStream.foreachBatch(batch_writer(store)).option("checkpointLocation", f"{out}/_checkpoints/{name}")
            .trigger(availableNow=True).start()
            for name, df, store in (("events", events, store_events),
                                    ("payments", read_log_stream(spark, root, "addon_purchases", max_files), store_payments))]


def streamed_payments(spark: SparkSession, out: str) -> DataFrame:
    """The payment table kept by ``stream_events``."""
    return AppendTable(out, "payments").read(spark, _PAYMENT_TABLE).drop("day")


def stream_events(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                  max_files: int | None = None) -> DataFrame:
    """Run the event and payment streams to the end of the landed logs; returns the event table."""
    run_to_end(start_event_streams(spark, root, out, cfg, max_files))
    return AppendTable(out, "events").read(spark, _EVENT_TABLE).select(*EVENT_COLUMNS)


_COUNT_TABLE = "day date, event_name string, event_refer string, events long"


def event_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts per day, name and trigger place so far; readable while the stream runs."""
    parts = AppendTable(out, "event_counts").read(spark, _COUNT_TABLE)
    return parts.groupBy("day", "event_name", "event_refer").agg(F.sum("events").alias("events"))


def stream_event_counts(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                        max_files: int | None = None) -> DataFrame:
    """Count product events live; an event of any age counts once, in its own day.

    Each batch stores the ids it saw first and the counts of those events; the
    totals are the sum of the batches' counts.
    """
    events = gate_private(read_log_stream(spark, root, "product_events", max_files), cfg).where(
        F.col("event_name").isNotNull() & F.col("event_refer").isNotNull()).select(
        F.col("seq").alias("event_id"), F.to_date("received_at").alias("day"), "event_name", "event_refer")

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = AppendTable(out, "counted_events").append_unseen(batch, batch_id, "event_id")
        AppendTable(out, "event_counts").append(
            fresh.groupBy("day", "event_name", "event_refer").agg(F.count(F.lit(1)).alias("events")), batch_id)

    run_to_end([events.writeStream.foreachBatch(batch_writer(count)).option("checkpointLocation", f"{out}/_checkpoints/counts")
                .trigger(availableNow=True).start()])
    return event_counts(spark, out)


# ---------------------------------------------------------------------------
# Prospects and leads
# ---------------------------------------------------------------------------

_VISITOR_COLUMNS = {**{f.name: f.dataType.simpleString() for f in LOG_SCHEMAS["hit_beacons"].fields},
                    **{f.name: f.dataType.simpleString() for f in LOG_SCHEMAS["lead_submissions"].fields}}
LEAD_TABLE_COLUMNS = ingest.LEAD_COLUMNS + ("loginuser",)


_FIRST_VISITS = ("ip string, site string, _f struct<seq:bigint,url:string,refer_url:string,received_at:timestamp_ntz>, "
                 "kept boolean, batch long")


def _visitor_batch(spark: SparkSession, out: str, bots: DataFrame, ip_ranges: DataFrame, cfg: Config):
    leads_table = AppendTable(out, "leads")
    firsts_table = AppendTable(out, "first_visits")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = leads_table.read(spark, _lead_schema(spark, ip_ranges), before=batch_id)
        posts = batch.where(F.col("kind") == "post").select(*LOG_SCHEMAS["lead_submissions"].fieldNames())
        hits = batch.where(F.col("kind") == "hit").select(*LOG_SCHEMAS["hit_beacons"].fieldNames())
        # Admission: earlier SaaS-domain leads from the table plus this batch's own posts.
        fresh = posts.join(known.select(F.col("lead_id").alias("seq")), "seq", "left_anti")
        history = known.select(F.col("lead_id").alias("seq"), "email", "site", F.lit(None).cast("string").alias("ostype"))
        batch_posts = (ingest.clean_log(fresh, cfg).select(
            "seq", F.lower(F.trim("email")).alias("email"), F.lower(F.trim("domain")).alias("site"), "ostype"))
        everyone = history.unionByName(batch_posts)
        first_saas = (everyone.where(F.col("email").isNotNull() & F.col("site").contains(cfg.saas_site))
                      .groupBy(F.col("email").alias("_e")).agg(F.min("seq").alias("_first_saas")))
        admitted_seqs = (batch_posts.join(first_saas, F.col("email") == F.col("_e"), "left")
                         .where(~F.coalesce((F.lower(F.trim("ostype")) == cfg.self_hosted_ostype)
                                            & (F.col("_first_saas") < F.col("seq")), F.lit(False)))
                         .select("seq"))
        new_leads = ingest.build_leads(fresh.join(admitted_seqs, "seq", "left_semi"), ip_ranges, cfg,
                                       keep_login=True)
        leads_table.append(new_leads.select(*LEAD_TABLE_COLUMNS), batch_id)
        all_leads = leads_table.read(spark, _lead_schema(spark, ip_ranges), before=batch_id + 1)
        # First touch: the earliest hit so far of each pair that this batch has hits or leads of.
        rows = ingest.non_bot_hits(hits, bots, cfg, dedupe=False).select(
            "ip", "site", F.struct("seq", "url", "refer_url", "received_at").alias("_f"))
        touched = rows.select("ip", "site").union(new_leads.select("ip", "site").where("ip IS NOT NULL AND site IS NOT NULL")).distinct()
        seen = firsts_table.read(spark, _FIRST_VISITS, before=batch_id).join(touched, ["ip", "site"], "left_semi")
        firsts = rows.unionByName(seen.select("ip", "site", "_f")).groupBy("ip", "site").agg(F.min("_f").alias("_f"))
        pairs = ingest.first_lead_per_pair(all_leads)
        kept = F.col("_first_lead_seq").isNull() | (F.col("_f.seq") < F.col("_first_lead_seq"))
        firsts = firsts.join(pairs, (F.col("ip") == F.col("_l_ip")) & (F.col("site") == F.col("_l_site")), "left")
        firsts_table.append(firsts.select("ip", "site", "_f", kept.alias("kept"), F.lit(batch_id).cast("long").alias("batch")), batch_id)

    return handle


def _lead_schema(spark: SparkSession, ip_ranges: DataFrame) -> StructType:
    probe = ingest.build_leads(spark.createDataFrame([], LOG_SCHEMAS["lead_submissions"]), ip_ranges,
                               DEFAULT_CONFIG, keep_login=True)
    return StructType([probe.schema[c] for c in LEAD_TABLE_COLUMNS])


def prospects_from_state(state: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Prospect rows (with referrer label and geography) from the first-touch state."""
    from leadlytics.functions.text import referrer_label

    rows = state.select("ip", "site", F.col("_f.seq").alias("first_seq"), F.col("_f.url").alias("url"),
                        referrer_label(F.col("_f.refer_url")).alias("referrer"),
                        F.col("_f.received_at").alias("created"))
    return attach_geo(rows, "ip", ip_ranges, ingest.GEO_COLUMNS + ("hostname", "org")).select(*ingest.PROSPECT_COLUMNS)


def stream_visitors(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                    max_files: int | None = None) -> DataFrame:
    """Admit leads and maintain first-touch prospects from the hit and form streams."""
    bots = read_table(spark, root, "bot_ips")
    ip_ranges = read_table(spark, root, "ip_ranges")
    feed = envelope({"hit": read_log_stream(spark, root, "hit_beacons", max_files),
                     "post": read_log_stream(spark, root, "lead_submissions", max_files)}, _VISITOR_COLUMNS)
    q = (feed.writeStream.foreachBatch(batch_writer(_visitor_batch(spark, out, bots, ip_ranges, cfg)))
         .option("checkpointLocation", f"{out}/_checkpoints/visitors").trigger(availableNow=True).start())
    run_to_end([q])
    state = current_rows(AppendTable(out, "first_visits").read(spark, _FIRST_VISITS), ["ip", "site"], "batch")
    return prospects_from_state(state.where("kept"), ip_ranges)


def streamed_leads(spark: SparkSession, out: str, ip_ranges: DataFrame) -> DataFrame:
    return AppendTable(out, "leads").read(spark, _lead_schema(spark, ip_ranges)).select(*ingest.LEAD_COLUMNS)


# ---------------------------------------------------------------------------
# Page visits with per-user high-water marks
# ---------------------------------------------------------------------------

_ENTRY_SCHEMA = StructType([StructField("user_code", StringType()), StructField("upload_seq", LongType()),
                            StructField("position", IntegerType()), StructField("url", StringType()),
                            StructField("t", StringType())])
_MARK_SCHEMA = StructType([StructField("mark_t", StringType()), StructField("mark_position", IntegerType())])


def _emit_unseen(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit entries above the user's mark, upload by upload in seq order."""
    rows = pd.concat(list(batches), ignore_index=True)
    mark = tuple(state.get) if state.exists else None
    kept = []
    for _, upload in rows.sort_values(["upload_seq", "position"]).groupby("upload_seq", sort=True):
        if mark is None:
            fresh = upload
        else:
            fresh = upload[(upload["t"] > mark[0]) | ((upload["t"] == mark[0]) & (upload["position"] > mark[1]))]
        kept.append(fresh)
        top = upload.sort_values(["t", "position"]).iloc[-1]
        candidate = (top["t"], int(top["position"]))
        mark = candidate if mark is None or candidate > mark else mark
    state.update(mark)
    yield pd.concat(kept, ignore_index=True) if kept else rows.iloc[0:0]


def start_page_visit_stream(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                            max_files: int | None = None):
    uploads = gate_private(read_log_stream(spark, root, "history_uploads", max_files), cfg).where(
        F.col("usr_code").isNotNull())
    entries = (ingest.explode_blob(uploads.select(F.col("usr_code").alias("user_code"),
                                                  F.col("seq").alias("upload_seq"), "usr_pages"),
                                   "usr_pages", ["user_code", "upload_seq"])
               .withColumn("_ts", parse_client_time(F.col("lastmodified")))
               .where(~blank(F.col("url")) & F.col("_ts").isNotNull())
               .select("user_code", "upload_seq", "position", F.trim("url").alias("url"),
                       F.date_format("_ts", "yyyy-MM-dd HH:mm:ss").alias("t")))
    fresh = entries.groupBy("user_code").applyInPandasWithState(
        _emit_unseen, _ENTRY_SCHEMA, _MARK_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    visits = fresh.select("user_code", "upload_seq", "position", "url",
                          F.col("t").cast("timestamp_ntz").alias("visited_at"))
    return (visits.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoints/page_visits")
            .trigger(availableNow=True).start(f"{out}/page_visits"))


def stream_page_visits(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                       max_files: int | None = None) -> DataFrame:
    run_to_end([start_page_visit_stream(spark, root, out, cfg, max_files)])
    return spark.read.parquet(f"{out}/page_visits")


# ---------------------------------------------------------------------------
# Plan history
# ---------------------------------------------------------------------------


def _changed_rows(spark: SparkSession, out: str, name: str, changes: DataFrame, finish: Callable[[DataFrame], DataFrame],
                  key: str) -> DataFrame:
    """Run a stream of changed rows to its end, adding each batch to a table; returns the newest rows of every key."""
    table = AppendTable(out, name)
    schema = finish(spark.createDataFrame([], changes.schema)).withColumn("batch", F.lit(0).cast("long")).schema

    def store(batch: DataFrame, batch_id: int) -> None:
        table.append(finish(batch).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    run_to_end([changes.writeStream.foreachBatch(store).outputMode("update").option("checkpointLocation", f"{out}/_checkpoints/{name}")
                .trigger(availableNow=True).start()])
    return current_rows(table.read(spark, schema), key, "batch").drop("batch")


def stream_subscriptions(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                         max_files: int | None = None) -> DataFrame:
    """Maintain the plan history; a batch reads and writes only the emails that post in it."""
    use_state_store(spark)
    plans = read_table(spark, root, "plans")
    versions = plan_versions(read_log_stream(spark, root, "plan_changes", max_files))
    return _changed_rows(spark, out, "subscriptions", versions, lambda rows: with_plan_flags(rows, plans), "email")


# ---------------------------------------------------------------------------
# Sessions
# ---------------------------------------------------------------------------


def stream_sessions(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                    max_files: int | None = None) -> DataFrame:
    """Pair logins and logouts into sessions; a batch reads and writes only the users it has beacons of."""
    use_state_store(spark)
    sessions = login_sessions(ingest.login_rows(read_log_stream(spark, root, "login_beacons", max_files), cfg),
                              ingest.logout_rows(read_log_stream(spark, root, "logout_beacons", max_files), cfg))
    return _changed_rows(spark, out, "sessions", sessions, with_duration, "id")


# ---------------------------------------------------------------------------
# Live daily lead counts
# ---------------------------------------------------------------------------


def _daily_batch(spark: SparkSession, out: str, ip_ranges: DataFrame, internal_ips: DataFrame, cfg: Config,
                 lateness_days: int):
    saas_first = VersionedTable(out, "saas_first")
    counts = VersionedTable(out, "daily_counts")
    high = VersionedTable(out, "high_water")
    seen = AppendTable(out, "seen_posts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        old_seen = seen.read(spark, StructType([StructField("seq", LongType())]), before=batch_id)
        rows = dedupe_seq(batch.drop("_event_ts")).join(old_seen, "seq", "left_anti")
        seen.append(rows.select("seq"), batch_id)
        # Late rows: compare with the largest arrival time of all rows with a lower seq, private traffic included.
        carried = high.read(spark, before=batch_id)
        prior = carried.first()["max_received"] if carried is not None else None
        marked = running_max_before(rows, "seq", "received_at", "_before")
        if prior is not None:
            marked = marked.withColumn("_before", F.greatest("_before", F.lit(prior).cast("timestamp_ntz")))
        posts = gate_private(marked, cfg)
        on_time = posts.where(F.col("_before").isNull()
                               | (F.col("received_at") >= F.col("_before") - F.expr(f"INTERVAL {lateness_days} DAYS")))
        # Admission against every earlier SaaS-domain post of the same email.
        batch_saas = (posts.select(F.lower(F.trim("email")).alias("email"), F.lower(F.trim("domain")).alias("site"), "seq")
                      .where(F.col("email").isNotNull() & F.col("site").contains(cfg.saas_site))
                      .groupBy("email").agg(F.min("seq").alias("first_saas")))
        known = saas_first.read(spark, before=batch_id)
        merged = batch_saas if known is None else (
            known.unionByName(batch_saas).groupBy("email").agg(F.min("first_saas").alias("first_saas")))
        saas_first.write(merged, batch_id)
        lookup = merged.select(F.col("email").alias("_e"), "first_saas")
        admitted = (on_time.withColumn("email", F.lower(F.trim("email"))).withColumn("site", F.lower(F.trim("domain")))
                    .join(lookup, F.col("email") == F.col("_e"), "left")
                    .where(~F.coalesce((F.lower(F.trim("ostype")) == cfg.self_hosted_ostype)
                                       & (F.col("first_saas") < F.col("seq")), F.lit(False)))
                    .select("seq", "site", F.trim("loc").alias("ip"), "received_at"))
        external = exclude_internal(admitted, internal_ips)
        day_counts = (external.groupBy(local_day(F.col("received_at"), cfg.report_offset_minutes).alias("day"), "site")
                      .agg(F.count(F.lit(1)).alias("leads")))
        previous = counts.read(spark, before=batch_id)
        total = day_counts if previous is None else (
            previous.unionByName(day_counts).groupBy("day", "site").agg(F.sum("leads").cast("long").alias("leads")))
        counts.write(total, batch_id)
        # One value carried between batches, kept as text so no clock zone is involved.
        top = rows.agg(F.date_format(F.max("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m")).first()["m"]
        values = [v for v in (top, prior) if v is not None]
        if values:
            high.write(spark.createDataFrame([(max(values),)], "max_received string"), batch_id)

    return handle


def stream_daily_counts(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG,
                        max_files: int | None = None, lateness_days: int = 7) -> DataFrame:
    """Live leads per (local day, site); posts arriving more than ``lateness_days`` late are dropped."""
    ip_ranges = read_table(spark, root, "ip_ranges")
    internal_ips = read_table(spark, root, "internal_ips")
    posts = _event_time(read_log_stream(spark, root, "lead_submissions", max_files)).withWatermark(
        "_event_ts", f"{lateness_days} days")
    q = (posts.writeStream.foreachBatch(batch_writer(_daily_batch(spark, out, ip_ranges, internal_ips, cfg,
                                                                  lateness_days)))
         .option("checkpointLocation", f"{out}/_checkpoints/daily_counts").trigger(availableNow=True).start())
    run_to_end([q])
    table = VersionedTable(out, "daily_counts").read(spark)
    if table is None:
        return spark.createDataFrame([], "day date, site string, leads bigint")
    return table.select("day", "site", "leads")

