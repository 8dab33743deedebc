"""Keeping the derived tables up to date as log rows land.

``refresh`` takes the log rows that it has not seen, up to some ``seq``, and adds to
each table what they change. Nothing stored is rewritten: a table is the rows
of all deliveries, and where new rows replace older ones, the newest delivery
that holds a key counts. Log order makes small changes enough, for example:

* a prospect's first visit and first lead never change once they are known;
* a visit list only grows at its end;
* plan versions of an email follow from its stored versions and its new posts;
* a new logout applies to a new login or to the last stored one.

What a table changed is passed on by key: a new lead can move the pages its
visitor saw first to another site, and these pages lead to the visits on them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlytics.config import DEFAULT_CONFIG, Config
from leadlytics.operators import ingest
from leadlytics.plans.jobs import table_step
from leadlytics.plans.warehouse import Warehouse
from leadlytics.sources.landed import read_table
from leadlytics.sources.schemas import LOG_SCHEMAS
from leadlytics.sources.sinks import committed, current_rows, mark_committed

#: Columns that name what a stored row replaces; rows of the other tables are only ever added.
REPLACED_BY = {"latest_history": "user_code", "build_page_catalog": "url", "backfill_page_visits": "user_code",
               "subscription_history": "email", "build_sessions": "id"}
TABLES = ("build_leads", "build_prospects", "build_prospect_visits", "build_events", "build_payments", *REPLACED_BY)


class Delivery(Warehouse):
    """The log rows after one ``seq``, up to another; the filter reaches the Parquet scan."""

    def __init__(self, spark: SparkSession, root: str, after: int, upto: int, cfg: Config):
        super().__init__(spark, root, cfg)
        self.after, self.upto = after, upto

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return rows.where((F.col("seq") > self.after) & (F.col("seq") <= self.upto)) if name in LOG_SCHEMAS else rows


def stored_rows(spark: SparkSession, out: str, name: str, before: int | None = None, schema: StructType | None = None) -> DataFrame | None:
    """What all deliveries, or those before one, added to a table; None if there was none.

    Tables in folders by day need their ``schema``, as empty ones have no file.
    """
    marks = committed(spark, f"{out}/{name}/_committed", before)
    paths = [] if marks is None else [r["path"] for r in marks.groupBy("key").agg(F.min("path").alias("path")).collect()]
    if not paths:
        return None
    if schema is None:
        return spark.read.parquet(*paths)
    return spark.read.schema(schema).option("basePath", f"{out}/{name}").parquet(*paths).drop("attempt")


def current(rows: DataFrame, key: str) -> DataFrame:
    """Rows of the newest delivery that holds their key."""
    return current_rows(rows, key, "delivery")


def having(rows: DataFrame, key: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is (with ``left_anti``: is not) in the first column of ``keys``."""
    return rows.join(keys.select(F.col(keys.columns[0]).alias("_key")), F.col(key) == F.col("_key"), how)


def take_delivery(spark: SparkSession, root: str, out: str, after: int, upto: int, cfg: Config) -> None:
    """Add to every table what the log rows after one ``seq``, up to another, change. Finished tables are skipped."""
    new = Delivery(spark, root, after, upto, cfg)

    def add(name: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, DataFrame]:
        """The rows this delivery adds, and those of earlier ones."""
        added = table_step(spark, out, name, upto, lambda: build().withColumn("delivery", F.lit(upto).cast("long")))[0]
        return added, earlier(name, added)

    def earlier(name: str, like: DataFrame) -> DataFrame:
        rows = stored_rows(spark, out, name, before=upto)
        return spark.createDataFrame([], like.schema) if rows is None else rows

    def new_leads() -> DataFrame:
        posts = ingest.without_known_customers(new.lead_log, stored_rows(spark, out, "build_leads", before=upto), cfg)
        return ingest.build_leads(posts, new.ip_ranges, cfg, keep_login=True)

    leads, older_leads = add("build_leads", new_leads)
    all_leads = older_leads.unionByName(leads)

    def new_prospects() -> DataFrame:
        rows = ingest.build_prospects(new.hit_log, all_leads, new.bots, new.ip_ranges, cfg)
        known = earlier("build_prospects", rows).select(F.col("ip").alias("_ip"), F.col("site").alias("_site"))
        return rows.join(known, (F.col("ip") == F.col("_ip")) & (F.col("site") == F.col("_site")), "left_anti")

    def visitors() -> None:
        add("build_prospects", new_prospects)
        add("build_prospect_visits", lambda: ingest.visit_stretches(new.hit_log, all_leads, new.bots, cfg))

    def new_histories() -> DataFrame:
        rows = ingest.latest_history(new.upload_log, leads, cfg)
        known = stored_rows(spark, out, "latest_history", before=upto)
        if known is None:
            return rows
        # A history keeps its first upload's time until a reset.
        known = current(having(known, "user_code", rows), "user_code").select(F.col("user_code").alias("_code"), F.col("created").alias("_created"))
        resets = ingest.login_resets(leads, cfg).select(F.col("user_code").alias("_reset")).distinct()
        rows = rows.join(known, F.col("user_code") == F.col("_code"), "left").join(resets, F.col("user_code") == F.col("_reset"), "left")
        created = F.when(F.col("_reset").isNull(), F.coalesce("_created", "created")).otherwise(F.col("created"))
        return rows.withColumn("created", created).drop("_code", "_created", "_reset")

    def browsing() -> None:
        histories, older_histories = add("latest_history", new_histories)

        def changed_pages() -> DataFrame:
            found = ingest.build_page_catalog(new.upload_log, all_leads, cfg)
            known = stored_rows(spark, out, "build_page_catalog", before=upto)
            if known is None:
                return found
            owners = ingest.newest_lead_site(leads).withColumnRenamed("user_code", "_owner")
            moved = (current(known, "url").join(owners, F.col("first_user") == F.col("_owner"))
                     .where(~F.col("site").eqNullSafe(F.col("lead_site"))).withColumn("site", F.col("lead_site")))
            return having(found, "url", known.select("url"), "left_anti").unionByName(moved.select(*found.columns))

        pages, older_pages = add("build_page_catalog", changed_pages)

        def changed_visits() -> DataFrame:
            touched = histories.select("user_code").union(
                having(leads.where("user_code IS NOT NULL"), "user_code", older_leads.select("user_code"), "left_anti").select("user_code"))
            known = stored_rows(spark, out, "backfill_page_visits", before=upto)
            if known is not None:
                touched = touched.union(having(current(known, "user_code"), "url", pages.select("url")).select("user_code"))
            touched = touched.distinct()
            latest = current(having(older_histories.unionByName(histories), "user_code", touched), "user_code")
            rows = ingest.history_visits(latest, all_leads, current(older_pages.unionByName(pages), "url"))
            # A user without any visit left still replaces the stored ones.
            return rows.unionByName(touched.withColumn("kept", F.lit(False)), allowMissingColumns=True)

        add("backfill_page_visits", changed_visits)

    def facts() -> None:
        add("build_events", lambda: new.events)
        add("build_payments", lambda: new.payments)

    def changed_plans() -> DataFrame:
        columns = ["seq", "email", "name", "plan_id", "plan_status", "user_type", "signed_up_ts", "last_login_ts", "received_at"]
        posts = ingest.plan_posts(new.plan_log).select(*columns)
        known = stored_rows(spark, out, "subscription_history", before=upto)
        if known is not None:
            versions = current(having(known, "email", posts.select("email")), "email")
            posts = posts.unionByName(versions.select(
                F.col("id").alias("seq"), "email", "name", "plan_id", "plan_status", "user_type", F.col("signed_up_date").alias("signed_up_ts"),
                F.col("last_login_date").alias("last_login_ts"), F.col("created").alias("received_at")))
        return ingest.plan_versions(posts, new.plans, ingest.scan_stretch(new.plan_log))

    def changed_sessions() -> DataFrame:
        logins, logouts = ingest.login_rows(new.login_log, cfg), ingest.logout_rows(new.logout_log, cfg)
        known = stored_rows(spark, out, "build_sessions", before=upto)
        if known is not None:
            keys = logouts.select(F.col("email").alias("_email"), F.col("user_id").alias("_user")).distinct()
            last = known.join(keys, (F.col("email") == F.col("_email")) & (F.col("osuser_id") == F.col("_user")), "left_semi").groupBy(
                "email", F.col("osuser_id").alias("user_id")).agg(F.max(F.struct(F.col("id").alias("seq"), F.col("last_login").alias("t"))).alias("_last"))
            logins = logins.unionByName(last.select("_last.seq", "email", "user_id", "_last.t"))
        return ingest.pair_sessions(logins, logouts, ingest.scan_stretch(new.login_log)).where((F.col("id") > after) | F.col("closed")).drop("closed")

    # These need nothing from one another, so the cluster can work on them at the same time.
    steps = (visitors, browsing, facts, lambda: add("subscription_history", changed_plans), lambda: add("build_sessions", changed_sessions))
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(step) for step in steps]:
            running.result()


def seq_range(spark: SparkSession, root: str) -> tuple[int, int]:
    """The lowest and highest ``seq`` in any log; zeros if all are empty."""
    ends = [read_table(spark, root, name).agg(F.min("seq").alias("low"), F.max("seq").alias("high")) for name in LOG_SCHEMAS]
    every = ends[0]
    for other in ends[1:]:
        every = every.union(other)
    return tuple(every.agg(F.coalesce(F.min("low"), F.lit(0)), F.coalesce(F.max("high"), F.lit(0))).first())


def refresh(spark: SparkSession, root: str, out: str, upto: int | None = None, cfg: Config = DEFAULT_CONFIG,
            take: Callable[[SparkSession, str, str, int, int, Config], None] = take_delivery) -> None:
    """Bring the tables under ``out`` up to date with the logs under ``root``, up to some ``seq`` (by default all rows).

    All logs must have landed up to there. Rows that an earlier call took are
    not read again, so handing them in twice changes nothing. A call that was
    stopped is finished first, with the rows it had begun with.
    """
    upto = seq_range(spark, root)[1] if upto is None else upto

    def marks(name: str) -> list[int]:
        found = committed(spark, f"{out}/_{name}")
        return [] if found is None else [r["key"] for r in found.select("key").distinct().collect()]

    done = max(marks("finished"), default=-1)
    for bound in [*sorted(k for k in marks("started") if k > done), upto]:
        if bound > done:
            mark_committed(spark, f"{out}/_started", bound, out)
            take(spark, root, out, done, bound, cfg)
            mark_committed(spark, f"{out}/_finished", bound, out)
            done = bound


def refreshed_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables as they are now, by the names of the reports that would build them from the whole logs."""
    tables = {name: stored_rows(spark, out, name) for name in TABLES}
    tables = {name: current(rows, REPLACED_BY[name]) if name in REPLACED_BY else rows for name, rows in tables.items()}
    tables["build_leads"] = tables["build_leads"].drop("loginuser")
    tables["build_prospect_visits"] = ingest.join_stretches(tables["build_prospect_visits"].withColumn("stretch", F.struct("delivery", "stretch")))
    tables["backfill_page_visits"] = tables["backfill_page_visits"].where("kept").drop("kept")
    return {name: rows.drop("delivery") for name, rows in tables.items()}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of several tables."""
    sizes = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, rows in tables.items()]
    out = sizes[0]
    for size in sizes[1:]:
        out = out.unionByName(size)
    return out
