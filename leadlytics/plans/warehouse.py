"""The derived tables of one landed location, built lazily.

``Warehouse`` reads the logs of a landed root with their explicit schemas and
exposes every derived table as a DataFrame property. Nothing runs until a
report calls an action, and a report that uses several tables gets a single
plan in which Catalyst can reuse shared scans and exchanges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.config import DEFAULT_CONFIG, Config
from leadlytics.functions.time import ntz
from leadlytics.operators import ingest, lists, people, scoring
from leadlytics.operators.clean import exclude_internal
from leadlytics.sources.landed import read_table
from leadlytics.sources.schemas import LOG_SCHEMAS


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, cfg: Config = DEFAULT_CONFIG, before: str | None = None):
        """``before`` leaves out log rows received at or after that stored time: the tables as they were then."""
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.before = before

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        return rows.where(F.col("received_at") < ntz(self.before)) if self.before and name in LOG_SCHEMAS else rows

    # Landed logs and reference tables ------------------------------------
    @cached_property
    def hit_log(self) -> DataFrame:
        return self.table("hit_beacons")

    @cached_property
    def lead_log(self) -> DataFrame:
        return self.table("lead_submissions")

    @cached_property
    def upload_log(self) -> DataFrame:
        return self.table("history_uploads")

    @cached_property
    def event_log(self) -> DataFrame:
        return self.table("product_events")

    @cached_property
    def payment_log(self) -> DataFrame:
        return self.table("addon_purchases")

    @cached_property
    def plan_log(self) -> DataFrame:
        return self.table("plan_changes")

    @cached_property
    def login_log(self) -> DataFrame:
        return self.table("login_beacons")

    @cached_property
    def logout_log(self) -> DataFrame:
        return self.table("logout_beacons")

    @cached_property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @cached_property
    def bots(self) -> DataFrame:
        return self.table("bot_ips")

    @cached_property
    def ip_ranges(self) -> DataFrame:
        return self.table("ip_ranges")

    @cached_property
    def internal_ips(self) -> DataFrame:
        return self.table("internal_ips")

    # Visitors and leads ---------------------------------------------------
    @cached_property
    def leads_with_login(self) -> DataFrame:
        return ingest.build_leads(self.lead_log, self.ip_ranges, self.cfg, keep_login=True)

    @cached_property
    def leads(self) -> DataFrame:
        return self.leads_with_login.select(*ingest.LEAD_COLUMNS)

    @cached_property
    def external_leads(self) -> DataFrame:
        """Leads with a known address that is not one of the company's own."""
        return exclude_internal(self.leads, self.internal_ips)

    @cached_property
    def prospects(self) -> DataFrame:
        return ingest.build_prospects(self.hit_log, self.leads, self.bots, self.ip_ranges, self.cfg)

    @cached_property
    def external_prospects(self) -> DataFrame:
        return exclude_internal(self.prospects, self.internal_ips)

    @cached_property
    def prospect_visits(self) -> DataFrame:
        return ingest.build_prospect_visits(self.hit_log, self.leads, self.bots, self.cfg)

    @cached_property
    def prospect_visit_rows(self) -> DataFrame:
        return ingest.prospect_visit_rows(self.hit_log, self.leads, self.bots, self.cfg)

    def exposed_prospects(self, patterns: Sequence[str]) -> DataFrame:
        """External prospects with one flag per URL pattern they visited."""
        rows = ingest.exposed_prospects(self.hit_log, self.leads, self.bots, patterns, self.cfg)
        return exclude_internal(rows, self.internal_ips)

    @cached_property
    def people(self) -> DataFrame:
        return people.link_people(self.leads, self.cfg)

    @cached_property
    def lead_traits(self) -> DataFrame:
        return scoring.lead_traits(self.leads, self.prospects, self.upload_log, self.events, self.subscriptions, self.cfg)

    # Histories and page visits ---------------------------------------------
    @cached_property
    def latest_history(self) -> DataFrame:
        return ingest.latest_history(self.upload_log, self.leads_with_login, self.cfg)

    @cached_property
    def history_summary(self) -> DataFrame:
        return lists.history_summary(self.latest_history, 10)

    @cached_property
    def lead_history(self) -> DataFrame:
        return ingest.explode_lead_history(self.latest_history)

    @cached_property
    def page_catalog(self) -> DataFrame:
        return ingest.build_page_catalog(self.upload_log, self.leads, self.cfg)

    @cached_property
    def new_page_visits(self) -> DataFrame:
        return ingest.new_page_visits(self.upload_log, self.page_catalog, self.cfg)

    @cached_property
    def page_visits(self) -> DataFrame:
        return ingest.backfill_page_visits(self.latest_history, self.leads, self.page_catalog)

    @cached_property
    def encoded_paths(self) -> DataFrame:
        return ingest.encode_paths(self.page_visits)

    # Product use ------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return ingest.build_events(self.event_log, self.cfg)

    @cached_property
    def payments(self) -> DataFrame:
        return ingest.build_payments(self.payment_log)

    @cached_property
    def subscriptions(self) -> DataFrame:
        return ingest.subscription_history(self.plan_log, self.plans)

    @cached_property
    def stamped_subscriptions(self) -> DataFrame:
        return ingest.stamp_activity(self.subscriptions, self.plan_log, self.login_log, self.logout_log, self.cfg)

    @cached_property
    def current_stamped(self) -> DataFrame:
        """The current plan version of each email, with stamped activity."""
        return self.stamped_subscriptions.where(F.col("current_active"))

    @cached_property
    def sessions(self) -> DataFrame:
        return ingest.build_sessions(self.login_log, self.logout_log, self.cfg)


class RefreshedWarehouse(Warehouse):
    """The same tables, read from a finished full refresh instead of being rebuilt from the logs.

    ``manifest`` is what ``full_refresh`` returned: one (table, rows, path) row
    per stored table. Only tables that a refresh does not keep read the logs.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame, cfg: Config = DEFAULT_CONFIG):
        super().__init__(spark, root, cfg)
        paths = {row["table"]: row["path"] for row in manifest.select("table", "path").collect()}
        for table, path in paths.items():
            name = "leads_with_login" if table == "leads" else table
            # A value in the instance takes the place of the lazily built table; ``day`` only partitions the files.
            self.__dict__[name] = spark.read.parquet(path).drop("day")
