"""Saved report definitions.

Each function takes a session and a landed root and returns the report as a
DataFrame; a ``Warehouse`` may stand for the root, for example one over
refreshed tables. Reports that users download also write their file. The parameters of each saved report (site, period, pages,
thresholds) are stated beside it; the operators themselves take them as
arguments, so other sites and periods are one call away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.config import DEFAULT_CONFIG as CFG
from leadlytics.functions.text import page_label, referrer_label
from leadlytics.functions.time import in_local_period, local_day, visitor_to_utc
from leadlytics.operators import funnels, lists, paths, people, reach, subscriptions, timeseries
from leadlytics.operators.clean import attach_geo, bot_list, clean_log
from leadlytics.operators.ingest import non_bot_hits, scan_stretch
from leadlytics.operators.landing import private_traffic
from leadlytics.plans.downloads import publish
from leadlytics.plans.warehouse import Warehouse
from leadlytics.sources.schemas import GATED_LOGS

YEAR = ("2024-01", "2024-12")
COMMUNITY = CFG.community_site
SAAS = CFG.saas_site
ADDON_PAGE = "https://product.example.org/add-on"
CHECKOUT_PAGE = "https://product.example.org/checkout.php"
CHECKOUT_CLICK = "Clicked add-on checkout button"
FUNNEL_STEPS = (("addon", ADDON_PAGE), ("checkout", CHECKOUT_CLICK))
SERVICES_PAGE = "https://product.example.org/services"
# Support offers recorded as click labels in browsing histories.
SUPPORT_OFFERS = (
    ("setup_help", "Offer: Setup Help - 399 one time"),
    ("standard_care", "Offer: Standard Care - 699 one time"),
    ("premium_care", "Offer: Premium Care - 1499 per year"),
)
# A/B signup arms: (arm, exposure URL pattern, signup form page name).
AB_ARMS = (
    ("A", "product.example.com/signup", "signup"),
    ("B", "product.example.com/signup?alter=a", "signup_abtest"),
)
AB_PERIOD = ("2024-01-01", "2024-03-31")


def _forms(page: str) -> tuple[tuple[str, tuple[str, ...]], ...]:
    return (("inline", (f"{page}_signup",)), ("popup", (f"{page}_signup_popup",)),
            ("exit popup", (f"{page}_signup_exitpopup",)))


# Landing pages: (page, exposure URL pattern, [(placement, form page names)]).
LANDING_PAGES = (
    ("signup", "product.example.com/signup", (("inline", ("signup", "signupabtest")),)),
    ("home_a", "product.example.com/", _forms("home_a")),
    ("home_b", "product.example.com/?ref=b", _forms("home_b")),
    ("pricing", "product.example.com/pricing", _forms("pricing")),
)


def _w(spark: SparkSession, root: str | Warehouse) -> Warehouse:
    return root if isinstance(root, Warehouse) else Warehouse(spark, root, CFG)


# ---------------------------------------------------------------------------
# Built tables
# ---------------------------------------------------------------------------


def build_prospects(spark, root):
    return _w(spark, root).prospects


def build_prospect_visits(spark, root):
    return _w(spark, root).prospect_visits


def build_leads(spark, root):
    return _w(spark, root).leads


def latest_history(spark, root):
    return _w(spark, root).latest_history


def build_page_catalog(spark, root):
    return _w(spark, root).page_catalog


def new_page_visits(spark, root):
    return _w(spark, root).new_page_visits


def backfill_page_visits(spark, root):
    return _w(spark, root).page_visits


def encode_paths(spark, root):
    return _w(spark, root).encoded_paths


def build_events(spark, root):
    return _w(spark, root).events


def build_payments(spark, root):
    return _w(spark, root).payments


def subscription_history(spark, root):
    return _w(spark, root).subscriptions


def build_sessions(spark, root):
    return _w(spark, root).sessions


def stamp_activity(spark, root):
    return _w(spark, root).stamped_subscriptions.select(
        "id", "email", "plan_id", "current_active", "last_login_date", "last_logout_date")


def land_beacons(spark, root):
    """Per-log landing counts; the cleaned logs and quarantine go to a fresh folder."""
    from leadlytics.plans import jobs

    return jobs.land_logs(spark, root, _stream_folder(spark, "land_beacons"), CFG)


def drop_private_traffic(spark, root):
    w = _w(spark, root)
    return private_traffic({name: w.table(name) for name in GATED_LOGS}, CFG)


# ---------------------------------------------------------------------------
# Cleaning and enrichment
# ---------------------------------------------------------------------------


def exclude_internal(spark, root):
    return _w(spark, root).external_leads.select("lead_id", "ip")


def drop_bots(spark, root):
    w = _w(spark, root)
    rows = clean_log(w.hit_log, CFG).select("seq", "clientip")
    listed = bot_list(w.bots).withColumnRenamed("ip", "_bot_ip")
    return rows.join(listed, F.trim("clientip") == F.col("_bot_ip"), "left_anti")


def normalize_referrers(spark, root):
    hits = _w(spark, root).hit_log.dropDuplicates(["seq"])
    return hits.select("seq", referrer_label(F.col("refer_url")).alias("referrer"))


def enrich_geo(spark, root):
    hits = _w(spark, root).hit_log
    ips = hits.select(F.trim("clientip").alias("ip")).where(F.col("ip").isNotNull()).distinct()
    geo = attach_geo(ips, "ip", _w(spark, root).ip_ranges,
                     ("country_code", "country", "city", "timezone", "org"), keep_range=True)
    from leadlytics.functions.ip import ipv4_num

    return geo.select("ip", ipv4_num(F.col("ip")).alias("ip_num"), "range_id", "country_code", "country",
                      "city", "timezone", "org")


def explode_lead_history(spark, root):
    return _w(spark, root).lead_history


def explode_prospect_history(spark, root):
    return lists.explode_prospect_history(_w(spark, root).prospect_visit_rows)


def label_pages(spark, root):
    cat = _w(spark, root).page_catalog
    return cat.select("url", page_label(F.col("url"), CFG.home_hosts).alias("label"))


def visit_depth(spark, root):
    return lists.visit_depth(_w(spark, root).latest_history)


def visitor_time_to_utc(spark, root):
    w = _w(spark, root)
    offsets = (w.leads.where(F.col("user_code").isNotNull()).groupBy(F.col("user_code").alias("_o_code"))
               .agg(F.max_by("timezone", "lead_id").alias("offset")))
    rows = w.page_visits.join(offsets, F.col("user_code") == F.col("_o_code"), "left")
    return rows.select("user_code", "position", "visited_at", "offset",
                       visitor_to_utc(F.col("visited_at"), F.col("offset")).alias("visited_utc"))


def location_profile(spark, root):
    return lists.location_profile(_w(spark, root).prospects)


def in_period(spark, root):
    leads = _w(spark, root).leads
    rows = lists.local_created_between(leads, "2024-03-01", "2024-03-31", CFG)
    return rows.select("lead_id", local_day(F.col("created"), CFG.report_offset_minutes).alias("local_day"))


def daily_lead_calendar(spark, root):
    leads = _w(spark, root).external_leads
    return timeseries.daily_counts(leads, "created", "2024-01-01", "2024-12-31", CFG, name="leads")


def distinct_values(spark, root):
    w = _w(spark, root)
    return lists.distinct_values(w.leads, w.events)


def plan_catalog(spark, root):
    return lists.plan_catalog(_w(spark, root).plans, CFG)


# ---------------------------------------------------------------------------
# Lists and segments
# ---------------------------------------------------------------------------


def search_leads(spark, root):
    return lists.search(_w(spark, root).leads, "nad").select("lead_id")


def filter_columns(spark, root):
    rows = lists.filter_columns(_w(spark, root).leads, {"name": "ar", "country": "india", "page_name": "signup"})
    return rows.select("lead_id", "name", "country", "page_name")


def filter_scope(spark, root):
    w = _w(spark, root)
    rows = lists.filter_scope(w.leads, w.latest_history, CFG, site=COMMUNITY, recent_days=7, known_city=True)
    return rows.select("lead_id", "created_day", "updated_day")


def sort_page(spark, root):
    return lists.sort_page(_w(spark, root).leads, offset=40, limit=20).select("rank", "lead_id", "ip")


def listing_counts(spark, root):
    w = _w(spark, root)
    return lists.listing_counts(w.leads, w.prospects, w.internal_ips, COMMUNITY)


def lead_list(spark, root):
    w = _w(spark, root)
    rows = lists.lead_list(w.external_leads, w.history_summary, w.current_stamped, w.plans, CFG)
    return publish(rows, "lead_list")


def sorted_leads(spark, root):
    """Position of every lead when the list is sorted by country and depth, by plan and name, or by address."""
    w = _w(spark, root)
    return lists.list_ranks(
        lists.sortable_leads(w.external_leads, w.history_summary, w.subscriptions)
        .select("lead_id", "country", "depth", "plan_id", "name", "ip", "created"),
        {"country_rank": [("country", "asc"), ("depth", "desc")], "plan_rank": [("plan_id", "desc"), ("name", "asc")],
         "ip_rank": [("ip", "asc"), ("created", "desc")]}, ids=["lead_id"])


def prospect_list(spark, root):
    w = _w(spark, root)
    return lists.prospect_list(w.external_prospects, w.prospect_visit_rows, CFG)


def _engaged(w: Warehouse) -> DataFrame:
    return lists.engaged_leads(w.external_leads, w.history_summary, threshold=10)


def engaged_leads(spark, root):
    return _engaged(_w(spark, root))


def recent_pages(spark, root):
    return lists.recent_pages(_w(spark, root).lead_history, 10)


def lead_timeline(spark, root):
    w = _w(spark, root)
    return lists.lead_timeline(w.leads, w.lead_history, CFG)


def prospect_timeline(spark, root):
    w = _w(spark, root)
    exploded = lists.explode_prospect_history(w.prospect_visit_rows)
    return lists.prospect_timeline(exploded, lists.location_profile(w.prospects), CFG)


def event_timeline(spark, root):
    w = _w(spark, root)
    return lists.event_timeline(w.leads, w.events)


def neighbours(spark, root):
    return lists.neighbours(_w(spark, root).external_leads)


def prospect_neighbours(spark, root):
    return lists.prospect_neighbours(_w(spark, root).prospects)


def site_pages(spark, root):
    return lists.site_pages(_w(spark, root).page_catalog, COMMUNITY, CFG)


def leads_by_code(spark, root):
    w = _w(spark, root)
    return lists.leads_by_code(w.leads, w.latest_history)


def never_logged_in(spark, root):
    w = _w(spark, root)
    return lists.never_logged_in(w.external_leads, w.current_stamped)


def dormant_paid(spark, root):
    w = _w(spark, root)
    return lists.dormant_paid(w.external_leads, w.current_stamped, CFG, days=7)


def no_login_since_signup(spark, root):
    w = _w(spark, root)
    return lists.no_login_since_signup(w.leads, w.current_stamped, SAAS)


def reminder_audience(spark, root):
    w = _w(spark, root)
    return lists.reminder_audience(_engaged(w), w.leads, limit=50)


def anonymous_vs_real(spark, root):
    leads = lists.local_created_between(_w(spark, root).external_leads, "2024-01-01", "2024-06-30", CFG)
    return lists.anonymous_vs_real(leads.where(F.col("site") == SAAS), CFG)


# ---------------------------------------------------------------------------
# Paths and pages
# ---------------------------------------------------------------------------


def visitor_paths(spark, root):
    w = _w(spark, root)
    return paths.visitor_paths(w.page_visits, w.external_leads, COMMUNITY, "2024-03-01", "2024-03-31")


def slice_paths(spark, root):
    return paths.slice_paths(visitor_paths(spark, root), ADDON_PAGE, CHECKOUT_PAGE)


def path_frequency(spark, root):
    return paths.path_frequency(slice_paths(spark, root))


def path_steps_by_day(spark, root):
    return paths.path_steps_by_day(slice_paths(spark, root))


def path_report(spark, root):
    return publish(paths.path_report(slice_paths(spark, root), more_than=5), "path_report")


def session_paths(spark, root):
    w = _w(spark, root)
    return paths.session_paths(w.page_visits, w.external_leads, gap_minutes=30)


def legacy_path_counts(spark, root):
    return paths.legacy_path_counts(_w(spark, root).encoded_paths, COMMUNITY, ADDON_PAGE, CHECKOUT_PAGE)


def page_popularity(spark, root):
    return paths.page_popularity(_w(spark, root).page_visits, COMMUNITY, "2024-06-01 00:00:00",
                                 "2024-06-30 23:59:59", CFG)


# ---------------------------------------------------------------------------
# Funnels and experiments
# ---------------------------------------------------------------------------


def _site_period(df: DataFrame, site: str, start: str, end: str, column: str = "created") -> DataFrame:
    return df.where((F.col("site") == site) & in_local_period(F.col(column), start, end, CFG.report_offset_minutes))


def conversion_funnel(spark, root):
    w = _w(spark, root)
    prospects = _site_period(w.external_prospects, COMMUNITY, "2024-01-01", "2024-01-31")
    leads = _site_period(w.external_leads, COMMUNITY, "2024-01-01", "2024-01-31")
    return funnels.conversion_funnel(prospects, leads, w.latest_history, FUNNEL_STEPS)


def saas_funnel(spark, root):
    """SaaS product funnel of the first quarter: leads are those who signed up as active owners."""
    w = _w(spark, root)
    period = ("2024-01-01", "2024-03-31")
    return funnels.conversion_funnel(_site_period(w.external_prospects, SAAS, *period),
                                     funnels.signed_up_leads(w.external_leads, w.subscriptions, *period, CFG),
                                     w.latest_history, FUNNEL_STEPS)


def branching_funnel(spark, root):
    w = _w(spark, root)
    leads = _site_period(w.external_leads, COMMUNITY, "2024-01-01", "2024-01-31")
    return funnels.branching_funnel(leads, w.latest_history, ("services", SERVICES_PAGE), SUPPORT_OFFERS)


def _signup_pairs(w: Warehouse) -> DataFrame:
    return funnels.signup_pairs(w.external_leads, w.subscriptions, "2024-01-01", "2024-03-31", CFG)


def signup_plan_split(spark, root):
    w = _w(spark, root)
    return funnels.signup_plan_split(_signup_pairs(w), w.plans, CFG)


def plan_conversions(spark, root):
    w = _w(spark, root)
    return funnels.plan_conversions(_signup_pairs(w), w.plans)


def _experiment_population(w: Warehouse, patterns: Sequence[str], start: str, end: str):
    """Prospects (with a flag per URL pattern) and leads created in the period."""
    period = in_local_period(F.col("created"), start, end, CFG.report_offset_minutes)
    return w.exposed_prospects(patterns).where(period), w.external_leads.where(period)


def ab_signups(spark, root):
    exposed, leads = _experiment_population(_w(spark, root), [url for _, url, _ in AB_ARMS], *AB_PERIOD)
    return funnels.ab_signups(exposed, leads, AB_ARMS)


def landing_conversions(spark, root):
    exposed, leads = _experiment_population(_w(spark, root), [url for _, url, _ in LANDING_PAGES], *AB_PERIOD)
    return funnels.landing_conversions(exposed, leads, LANDING_PAGES)


def addon_buyers(spark, root):
    return funnels.addon_buyers(_w(spark, root).payments, "2024-01-01", "2024-01-31", CFG)


def daily_site_digest(spark, root):
    return publish(funnels.daily_site_digest(_w(spark, root).external_leads, CFG), "daily_site_digest")


# ---------------------------------------------------------------------------
# Cohorts and time series
# ---------------------------------------------------------------------------


def _cohort_metrics(w: Warehouse, site: str):
    """Grid metrics of a site; payments run on the community site, product metrics on SaaS sites."""
    prospects = w.external_prospects.where(F.col("site") == site)
    leads = w.external_leads.where(F.col("site") == site)
    is_community = site == CFG.community_site
    is_saas = site in CFG.saas_group
    paid_owners = subscriptions.active_owners(w.subscriptions).join(
        subscriptions.free_ids(w.plans, CFG), F.col("plan_id") == F.col("_free_id"), "left_anti")
    return [
        ("prospects", prospects, "created"),
        ("leads", leads, "created"),
        ("payments", w.payments if is_community else None, "payment_on"),
        ("key_events", timeseries.key_events(w.events) if is_saas else None, "created_at"),
        ("paid_owners", paid_owners if is_saas else None, "created"),
    ]


def cohort_grid(spark, root):
    w = _w(spark, root)
    return timeseries.cohort_grid(_cohort_metrics(w, COMMUNITY), *YEAR, CFG, spark=spark)


def monthly_visitors(spark, root):
    prospects = _w(spark, root).external_prospects.where(F.col("site") == SAAS)
    return timeseries.monthly_counts(prospects, "created", *YEAR, CFG, name="prospects")


def key_activity(spark, root):
    return timeseries.key_activity(_w(spark, root).events, "2024-03", 2, CFG)


def event_breakdown(spark, root):
    return timeseries.event_breakdown(_w(spark, root).events, "2024-04-01", "2024-04-30")


def event_period_compare(spark, root):
    return timeseries.event_period_compare(_w(spark, root).events, "2024-04-01", "2024-04-30",
                                           "2024-03-02", "2024-03-31")


def _subscribed_sessions(w: Warehouse) -> DataFrame:
    return timeseries.subscribed_sessions(w.sessions, w.subscriptions)


def daily_active_users(spark, root):
    w = _w(spark, root)
    return timeseries.daily_active_users(_subscribed_sessions(w), "2024-05-01", "2024-05-31", CFG)


def active_users_by_tier(spark, root):
    w = _w(spark, root)
    return timeseries.active_users_by_tier(_subscribed_sessions(w), w.subscriptions, w.plans,
                                           "2024-05-01", "2024-05-31", CFG)


def last_login_histogram(spark, root):
    return timeseries.last_login_histogram(_w(spark, root).stamped_subscriptions, "2024-06-01", "2024-06-30", CFG)


def approx_page_reach(spark, root):
    return timeseries.approx_page_reach(_w(spark, root).page_visits, "2024-01-01", "2024-12-31")


def approx_daily_visitors(spark, root):
    w = _w(spark, root)
    hits = non_bot_hits(w.hit_log, w.bots, CFG, dedupe=True)
    return timeseries.approx_daily_visitors(hits)


# ---------------------------------------------------------------------------
# Subscriptions and exports
# ---------------------------------------------------------------------------


def monthly_subscription_status(spark, root):
    w = _w(spark, root)
    return subscriptions.monthly_subscription_status(w.subscriptions, w.plans, *YEAR, CFG)


def _upgraded_june(w: Warehouse) -> DataFrame:
    return subscriptions.subscription_details(w.subscriptions, w.plans, "upgraded", "2024-06", CFG)


def subscription_details(spark, root):
    return _upgraded_june(_w(spark, root)).select("id", "email", "name", "plan_id", "plan_name", "rank")


def previous_plan(spark, root):
    w = _w(spark, root)
    return subscriptions.previous_plan(w.subscriptions, w.plans)


def customer_export(spark, root):
    w = _w(spark, root)
    rows = subscriptions.customer_export(_upgraded_june(w), subscriptions.previous_plan(w.subscriptions, w.plans),
                                         w.leads, w.internal_ips, w.sessions, w.events)
    return publish(rows, "customer_export")


def lead_activity_export(spark, root):
    w = _w(spark, root)
    rows = subscriptions.lead_activity_export(w.leads, w.latest_history, w.events, w.subscriptions, w.plans,
                                              SAAS, "2024-12-01", CFG)
    return publish(rows, "lead_activity_export")


def community_export(spark, root):
    w = _w(spark, root)
    rows = subscriptions.community_export(w.leads, w.latest_history, w.events, COMMUNITY, "2024-12-01")
    return publish(rows, "community_export")


# ---------------------------------------------------------------------------
# Streaming forms (each runs to the end of the landed logs in a fresh folder)
# ---------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, name: str) -> str:
    from leadlytics.session import new_run_folder

    return new_run_folder(spark, name)


def stream_events(spark, root):
    from leadlytics.streaming import jobs

    return jobs.stream_events(spark, root, _stream_folder(spark, "stream_events"), CFG)


def stream_visitors(spark, root):
    from leadlytics.streaming import jobs

    prospects = jobs.stream_visitors(spark, root, _stream_folder(spark, "stream_visitors"), CFG)
    return prospects.select("ip", "site", "first_seq", "url", "referrer", "created")


def stream_page_visits(spark, root):
    from leadlytics.streaming import jobs

    return jobs.stream_page_visits(spark, root, _stream_folder(spark, "stream_page_visits"), CFG)


def stream_subscriptions(spark, root):
    from leadlytics.streaming import jobs

    table = jobs.stream_subscriptions(spark, root, _stream_folder(spark, "stream_subscriptions"), CFG)
    return table.select("id", "email", "plan_id", "current_active", "upgrade_status", "downgrade_status")


def stream_sessions(spark, root):
    from leadlytics.streaming import jobs

    return jobs.stream_sessions(spark, root, _stream_folder(spark, "stream_sessions"), CFG)


def stream_event_counts(spark, root):
    from leadlytics.streaming import jobs

    return jobs.stream_event_counts(spark, root, _stream_folder(spark, "stream_event_counts"), CFG)


def stream_daily_counts(spark, root):
    from leadlytics.streaming import jobs

    return jobs.stream_daily_counts(spark, root, _stream_folder(spark, "stream_daily_counts"), CFG)


# ---------------------------------------------------------------------------
# Jobs (each writes its outputs to a fresh folder and returns a manifest)
# ---------------------------------------------------------------------------


def full_refresh(spark, root):
    from leadlytics.plans import jobs

    return jobs.full_refresh(spark, root, _stream_folder(spark, "full_refresh"), CFG)


def incremental_refresh(spark, root):
    """The tables after the logs have landed in three deliveries, each taken up when it arrives."""
    from leadlytics.plans import refresh

    out = _stream_folder(spark, "incremental_refresh")
    first, last = refresh.seq_range(spark, root)
    for upto in (first + (last - first) // 3, first + 2 * (last - first) // 3, last):
        refresh.refresh(spark, root, out, upto, CFG)
    return refresh.table_sizes(refresh.refreshed_tables(spark, out))


def append_daily_facts(spark, root):
    """Days of the fact tables after the logs have landed in three deliveries, each appended when it arrives."""
    from leadlytics.plans import daily, refresh

    out = _stream_folder(spark, "append_daily_facts")
    first, last = refresh.seq_range(spark, root)
    for upto in (first + (last - first) // 3, first + 2 * (last - first) // 3, last):
        daily.append_daily_facts(spark, root, out, upto, CFG)
    return daily.day_sizes(daily.stored_facts(spark, root, out, CFG))


def cohort_report(spark, root):
    from leadlytics.plans import jobs

    return jobs.cohort_report(spark, root, _stream_folder(spark, "cohort_report"), COMMUNITY, *YEAR, CFG)


def analytics_report(spark, root):
    from leadlytics.plans import jobs

    return jobs.analytics_report(spark, root, _stream_folder(spark, "analytics_report"), "2024-05-01",
                                 "2024-05-31", CFG)


def funnel_report(spark, root):
    from leadlytics.plans import jobs

    return jobs.funnel_report(spark, root, _stream_folder(spark, "funnel_report"), COMMUNITY, "2024-01-01",
                              "2024-01-31", CFG)


# ---------------------------------------------------------------------------
# Acquisition and plan movement
# ---------------------------------------------------------------------------


def lead_sources(spark, root):
    return funnels.lead_sources(_w(spark, root).external_leads, *YEAR, CFG)


def plan_transitions(spark, root):
    w = _w(spark, root)
    return subscriptions.plan_transitions(w.subscriptions, w.plans, *YEAR, CFG)


def feature_usage_by_plan(spark, root):
    w = _w(spark, root)
    return subscriptions.feature_usage(w.events, w.subscriptions, w.plans, scan_stretch(w.event_log))


def entry_pages(spark, root):
    w = _w(spark, root)
    return paths.entry_pages(non_bot_hits(w.hit_log, w.bots, CFG), w.leads)


def rolling_page_reach(spark, root):
    """Users per page in the last 7 and 30 days, for every day of the year."""
    from leadlytics.plans import jobs

    days = jobs.page_days(spark, root, _stream_folder(spark, "page_days"), CFG)
    return reach.rolling_reach(days, "2024-01-01", "2024-12-31", {"users_7": 7, "users_30": 30})


# ---------------------------------------------------------------------------
# People
# ---------------------------------------------------------------------------


def link_people(spark, root):
    return _w(spark, root).people


def customer_journey(spark, root):
    w = _w(spark, root)
    return people.customer_journey(w.leads, w.people, w.prospects, w.subscriptions, w.plans, w.sessions, w.payments, CFG)


def retention_cohorts(spark, root):
    w = _w(spark, root)
    return people.retention_cohorts(w.subscriptions, w.sessions, *YEAR, CFG)


def addon_revenue(spark, root):
    w = _w(spark, root)
    return people.addon_revenue(w.table("addon_charges"), w.payment_log, CFG)


def revenue_by_source(spark, root):
    w = _w(spark, root)
    return people.revenue_by_source(w.table("addon_charges"), w.payment_log, w.leads, w.people, w.prospects, CFG)


def lead_score(spark, root):
    """Scores of the leads since September, so that sales calls the likeliest customers first."""
    from leadlytics.plans import jobs

    return jobs.lead_score(spark, root, _stream_folder(spark, "lead_score"), cfg=CFG)
