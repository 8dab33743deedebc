"""Multi-table jobs: the full refresh and the report pages.

``full_refresh`` rebuilds every derived table from the landed logs in
dependency order. Each table is written before the next one reads it, which
cuts the lineage at every step. A rerun over the same input files skips the
tables already written, so a stopped refresh resumes where it was; once new
or changed files have landed, every table is built again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.config import DEFAULT_CONFIG, Config
from leadlytics.functions.time import ntz
from leadlytics.operators import funnels, ingest, lists, reach, scoring, subscriptions, timeseries
from leadlytics.plans import reports
from leadlytics.plans.warehouse import Warehouse
from leadlytics.sources.landed import BROKEN, read_table, read_text_log, table_path
from leadlytics.sources.sinks import committed, mark_committed, stored, write_attempt, write_json


def input_version(spark: SparkSession, root: str) -> int:
    """A number that changes when any file of a landed root is added, removed or changed."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return files.agg(F.coalesce(F.expr("bit_xor(file)"), F.lit(0))).first()[0]


def _committed_path(spark: SparkSession, folder: str, version: int) -> str | None:
    """The attempt folder holding a committed write of a refresh step over this input, if any."""
    marks = committed(spark, f"{folder}/_committed")
    row = None if marks is None else marks.where(F.col("key") == version).orderBy("path").first()
    return None if row is None else row["path"]


def table_step(spark: SparkSession, out: str, name: str, version: int, build: Callable[[], DataFrame],
               day_col: str | None = None) -> tuple[DataFrame, str]:
    """Build one table unless a committed write of it over this input exists; returns it and its path.

    Each attempt writes to its own folder and is marked committed afterwards,
    so a refresh stopped mid-write leaves an unmarked attempt that is ignored.
    """
    folder = f"{out}/{name}"
    path = _committed_path(spark, folder, version)
    if path is None:
        df = build()
        if day_col:
            df = df.withColumn("day", F.to_date(day_col))
        path = write_attempt(df, folder, "day" if day_col else None)
        mark_committed(spark, f"{folder}/_committed", version, path)
    if day_col:  # an empty table has no day's folder to take the columns from
        return spark.read.schema(build().schema).parquet(path).drop("day"), path
    return spark.read.parquet(path), path


def page_days(spark: SparkSession, root: str | Warehouse, out: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Stored daily summaries of all page visits, built once for each state of the logs."""
    w = root if isinstance(root, Warehouse) else Warehouse(spark, root, cfg)
    return table_step(spark, out, "page_days", input_version(spark, w.root), lambda: reach.page_days(w.page_visits))[0]


REFRESH_ORDER = ("leads", "prospects", "prospect_visits", "latest_history", "page_catalog", "page_visits",
                 "new_page_visits", "encoded_paths", "events", "payments", "subscriptions",
                 "stamped_subscriptions", "sessions")


def full_refresh(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild all derived tables under ``out``; returns (table, rows, path) per table."""
    w = Warehouse(spark, root, cfg)
    t: dict[str, DataFrame] = {}
    paths: dict[str, str] = {}
    version = input_version(spark, root)

    def step(name: str, build: Callable[[], DataFrame], day_col: str | None = None) -> None:
        t[name], paths[name] = table_step(spark, out, name, version, build, day_col)

    step("leads", lambda: w.leads_with_login)
    leads = t["leads"].select(*ingest.LEAD_COLUMNS)
    step("prospects", lambda: ingest.build_prospects(w.hit_log, leads, w.bots, w.ip_ranges, cfg))
    step("prospect_visits", lambda: ingest.build_prospect_visits(w.hit_log, leads, w.bots, cfg))
    step("latest_history", lambda: ingest.latest_history(w.upload_log, t["leads"], cfg))
    step("page_catalog", lambda: ingest.build_page_catalog(w.upload_log, leads, cfg))
    step("page_visits", lambda: ingest.backfill_page_visits(t["latest_history"], leads, t["page_catalog"]))
    step("new_page_visits", lambda: ingest.new_page_visits(w.upload_log, t["page_catalog"], cfg))
    step("encoded_paths", lambda: ingest.encode_paths(t["page_visits"]))
    step("events", lambda: ingest.build_events(w.event_log, cfg), day_col="created_at")
    step("payments", lambda: ingest.build_payments(w.payment_log), day_col="payment_on")
    step("subscriptions", lambda: ingest.subscription_history(w.plan_log, w.plans))
    step("stamped_subscriptions", lambda: ingest.stamp_activity(t["subscriptions"], w.plan_log, w.login_log, w.logout_log, cfg))
    step("sessions", lambda: ingest.build_sessions(w.login_log, w.logout_log, cfg))
    parts = [t[name].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows", F.lit(paths[name]).alias("path")) for name in REFRESH_ORDER]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def _manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(section, rows, path) for report sections written as JSON."""
    parts = [spark.read.json(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("section"), "rows", F.lit(path).alias("path")) for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_sections(spark: SparkSession, out: str, sections: dict[str, DataFrame]) -> DataFrame:
    written = {}
    for name, df in sections.items():
        path = f"{out}/{name}"
        write_json(df, path)
        written[name] = path
    return _manifest(spark, written)


def cohort_report(spark: SparkSession, root: str, out: str, site: str = DEFAULT_CONFIG.community_site,
                  first_month: str = "2024-01", last_month: str = "2024-12", cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cohort page: calendar grid, monthly subscription status and plan menus for one site and year."""
    w = Warehouse(spark, root, cfg)
    return _write_sections(spark, out, {
        "grid": timeseries.cohort_grid(reports._cohort_metrics(w, site), first_month, last_month, cfg, spark=spark),
        "subscription_status": subscriptions.monthly_subscription_status(w.subscriptions, w.plans, first_month,
                                                                         last_month, cfg),
        "plan_menus": lists.plan_catalog(w.plans, cfg),
    })


def analytics_report(spark: SparkSession, root: str, out: str, start: str = "2024-05-01", end: str = "2024-05-31",
                     cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Analytics page: event breakdown against the period before, daily active users and tiers."""
    import datetime as dt

    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (e - s).days + 1
    prev_end, prev_start = s - dt.timedelta(days=1), s - dt.timedelta(days=days)
    w = Warehouse(spark, root, cfg)
    sessions = timeseries.subscribed_sessions(w.sessions, w.subscriptions)
    return _write_sections(spark, out, {
        "event_breakdown": timeseries.event_breakdown(w.events, start, end),
        "event_compare": timeseries.event_period_compare(w.events, start, end, prev_start.isoformat(),
                                                         prev_end.isoformat()),
        "daily_active_users": timeseries.daily_active_users(sessions, start, end, cfg),
        "users_by_tier": timeseries.active_users_by_tier(sessions, w.subscriptions, w.plans, start, end, cfg),
    })


def funnel_report(spark: SparkSession, root: str, out: str, site: str = DEFAULT_CONFIG.community_site,
                  start: str = "2024-01-01", end: str = "2024-01-31", cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Funnel page: main funnel, service branch, plan split, A/B counts and add-on buyers.

    On a SaaS site the main funnel counts only leads who signed up as active owners.
    """
    w = Warehouse(spark, root, cfg)
    prospects = reports._site_period(w.external_prospects, site, start, end)
    leads = reports._site_period(w.external_leads, site, start, end)
    signed_up = funnels.signed_up_leads(w.external_leads, w.subscriptions, start, end, cfg)
    pairs = funnels.signup_pairs(w.external_leads, w.subscriptions, start, end, cfg)
    exposed, period_leads = reports._experiment_population(w, [url for _, url, _ in reports.AB_ARMS], start, end)
    return _write_sections(spark, out, {
        "funnel": funnels.conversion_funnel(prospects, signed_up if site in cfg.saas_group else leads,
                                            w.latest_history, reports.FUNNEL_STEPS),
        "service_branch": funnels.branching_funnel(leads, w.latest_history, ("services", reports.SERVICES_PAGE),
                                                   reports.SUPPORT_OFFERS),
        "plan_split": funnels.signup_plan_split(pairs, w.plans, cfg),
        "ab_signups": funnels.ab_signups(exposed, period_leads, reports.AB_ARMS),
        "addon_buyers": funnels.addon_buyers(w.payments, start, end, cfg),
    })


def land_logs(spark: SparkSession, root: str, out: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Land every log: explicit schema, re-deliveries and private traffic dropped, unreadable rows quarantined.

    Cleaned rows are written per log partitioned by stored day; rejected rows
    go to ``<out>/quarantine`` with the log name and reason. Rows are
    rebalanced on the day first: adaptive execution packs small days into few
    tasks and splits a large day over several, so the number of files follows
    the data rather than the number of reading tasks. Returns the per-log
    counts of the raw logs.
    """
    from leadlytics.operators.clean import dedupe_seq, private_flag
    from leadlytics.operators.landing import land_counts, log_problem, quarantine
    from leadlytics.sources.schemas import GATED_LOGS, LOG_SCHEMAS

    logs = {name: read_table(spark, root, name) for name in LOG_SCHEMAS}
    rejected = None
    for name, log in logs.items():
        if name in GATED_LOGS:
            log = log.where(~F.coalesce(private_flag(F.col("remote_ip"), cfg), F.lit(False)))
        checked = dedupe_seq(log).withColumn("_reason", log_problem(name))
        good = checked.where(F.col("_reason").isNull()).drop("_reason")
        dated = good.withColumn("day", F.to_date("received_at"))
        spread = dated.hint("rebalance", "day")
        spread.write.partitionBy("day").parquet(f"{out}/{name}.parquet")
        bad = quarantine(name, dedupe_seq(log))
        rejected = bad if rejected is None else rejected.unionByName(bad)
    rejected.write.parquet(f"{out}/quarantine")
    return land_counts(logs, cfg)


def land_text_log(spark: SparkSession, path: str, name: str, form: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Land a log that was delivered as text: its rows go to ``<out>/<name>.parquet``, bad records to ``<out>/quarantine``.

    Returns the landed rows, and the bad records with their text and the log's name.
    """
    rows = stored(read_text_log(spark, path, name, form), f"text-{name}")
    rows.where(F.col(BROKEN).isNull()).drop(BROKEN).write.parquet(table_path(out, name))
    bad = f"{out}/quarantine/{name}"
    rows.where(F.col(BROKEN).isNotNull()).select(F.lit(name).alias("log"), F.col(BROKEN).alias("record")).write.parquet(bad)
    return read_table(spark, out, name), spark.read.parquet(bad)


def append_visits(spark: SparkSession, root: str, table: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Append the page visits of newly landed uploads to ``table``, resuming from its marks.

    The rows to append are computed against the table as stored and written
    as a new batch folder, so the table is never rewritten in place. A table
    that exists but cannot be read is an error, and nothing is appended.
    """
    import uuid

    w = Warehouse(spark, root, cfg)
    try:
        stored = spark.read.parquet(table).drop("batch")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    rows = ingest.append_page_visits(w.upload_log, stored, w.page_catalog, cfg)
    rows.write.parquet(f"{table}/batch={uuid.uuid4().hex[:12]}")
    return spark.read.parquet(table).drop("batch")


def lead_score(spark: SparkSession, root: str, out: str, cut: str = "2024-09-01 00:00:00",
               cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Score the leads created since ``cut`` with a model learned from what was logged before it.

    Writes the model, the scores and their ranking quality under ``out``; returns (lead_id, score).
    """
    then, now = Warehouse(spark, root, cfg, before=cut), Warehouse(spark, root, cfg)
    scoring.train(scoring.with_outcome(then.lead_traits, then.subscriptions, then.plans, cfg)).write.parquet(f"{out}/model")
    fresh = now.lead_traits.where(F.col("created") >= ntz(cut))
    scored = scoring.with_outcome(scoring.score(fresh, spark.read.parquet(f"{out}/model")), now.subscriptions, now.plans, cfg)
    scored.write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    scoring.ranking_quality(scores).write.json(f"{out}/quality")
    return scores.select("lead_id", "score")
