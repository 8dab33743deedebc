"""Lists, search, drill-down timelines and audience segments.

Search and filters are ``Column`` predicates built from parameters, never SQL
text built from input. Per-user lists (recent pages, timelines) are computed
per key and joined once; nothing loops over result rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.ip import ipv4_num
from leadlytics.functions.text import blank, contains_ci, known, page_label
from leadlytics.functions.time import local_day, parse_client_time, to_local
from leadlytics.operators.ordering import global_rank, wrap_neighbours
from leadlytics.sources.schemas import HISTORY_BLOB

SEARCH_COLUMNS = ("name", "email", "user_code", "site", "referrer", "city", "country", "page_name")


def search(df: DataFrame, text: str, columns: Iterable[str] = SEARCH_COLUMNS) -> DataFrame:
    """Rows where any chosen column contains the text, literally and ignoring case."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | contains_ci(F.col(c), text)
    return df.where(cond)


def filter_columns(df: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Rows passing every per-column contains filter; NULL fails a filter."""
    cond = F.lit(True)
    for c, term in terms.items():
        cond = cond & contains_ci(F.col(c), term)
    return df.where(cond)


def filter_scope(leads: DataFrame, latest: DataFrame, cfg: Config, site: str | None = None,
                 recent_days: int | None = None, known_city: bool | None = None,
                 as_of: str | None = None) -> DataFrame:
    """Lead-list scope: a site, activity within the last days, known or unknown city.

    Filters compose with AND. Recency uses the report clock: a lead is recent
    when its created day or its history's last update day is after
    today - ``recent_days`` and not after today.
    """
    hist = latest.select(F.col("user_code").alias("_h_code"), F.col("updated").alias("_h_updated"))
    out = (leads.join(hist, F.col("user_code") == F.col("_h_code"), "left")
           .withColumn("created_day", local_day(F.col("created"), cfg.report_offset_minutes))
           .withColumn("updated_day", local_day(F.col("_h_updated"), cfg.report_offset_minutes)))
    if site is not None:
        out = out.where(F.col("site") == site)
    if recent_days is not None:
        today = local_day(F.lit(as_of or cfg.as_of).cast("timestamp_ntz"), cfg.report_offset_minutes)
        since = F.date_sub(today, recent_days)

        def recent(day: Column) -> Column:
            return (day > since) & (day <= today)

        out = out.where(F.coalesce(recent(F.col("created_day")), F.lit(False))
                        | F.coalesce(recent(F.col("updated_day")), F.lit(False)))
    if known_city is not None:
        has_city = known(F.col("city")) & (F.col("city") != "")
        out = out.where(has_city if known_city else ~F.coalesce(has_city, F.lit(False)))
    return out.drop("_h_code", "_h_updated")


def sort_order(df: DataFrame, by: Sequence[tuple[str, str]], ids: Sequence[str]) -> list[Column]:
    """A total order over the rows: (column, 'asc' or 'desc') pairs, then the identifying columns.

    Addresses compare by numeric IPv4 value, lists by length and text in lower
    case by code point. NULLs and malformed addresses come last either way.
    """
    order = []
    for name, direction in by:
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction {direction!r}")
        kind = df.schema[name].dataType.typeName()
        key = F.col(name)
        if name == "ip":
            key = ipv4_num(key)
        elif kind == "array":
            key = F.when(key.isNotNull(), F.size(key))
        elif kind == "string":
            key = F.lower(key)
        order.append(key.asc_nulls_last() if direction == "asc" else key.desc_nulls_last())
    return order + [F.col(c).asc() for c in ids]


def sort_page(df: DataFrame, offset: int, limit: int, by: Sequence[tuple[str, str]] = (("ip", "asc"),),
              ids: Sequence[str] = ("lead_id",)) -> DataFrame:
    """One page of a list sorted by any columns, with its ``rank`` in the whole list.

    ``limit`` -1 means all remaining rows, which are then ranked in many tasks.
    A bounded page is a top-k (``offset + limit`` rows per task), not a full sort.
    """
    order = sort_order(df, by, ids)
    if limit < 0:
        return global_rank(df, order).where(F.col("rank") > offset)
    # The page is at most ``limit`` rows, so numbering it in one task is bounded.
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + offset).cast("long"))


def list_ranks(df: DataFrame, orders: Mapping[str, Sequence[tuple[str, str]]], ids: Sequence[str]) -> DataFrame:
    """Rank of every row of a list in each named sort order."""
    for name, by in orders.items():
        df = global_rank(df, sort_order(df, by, ids), name=name)
    return df.select(*ids, *orders)


def listing_counts(leads: DataFrame, prospects: DataFrame, internal_ips: DataFrame, site: str) -> DataFrame:
    """Total and matching counts of the lead list (internal IPs excluded) and prospect list."""
    from leadlytics.operators.clean import exclude_internal

    lead_counts = exclude_internal(leads, internal_ips).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("site") == site).alias("matching"))
    prospect_counts = prospects.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("site") == site).alias("matching"))
    return (lead_counts.select(F.lit("leads").alias("listing"), "total", "matching")
            .unionByName(prospect_counts.select(F.lit("prospects").alias("listing"), "total", "matching")))


DEPTHS = ("raw_depth", "distinct_depth", "consecutive_depth")


def history_summary(latest: DataFrame, n: int = 10) -> DataFrame:
    """The latest history with its depths and the ``n`` most recent URLs (newest first) per user code.

    Everything is computed on the parsed snapshot of the row itself: the
    history is neither exploded nor shuffled. ``raw_depth`` counts all entries,
    ``distinct_depth`` different URLs and ``consecutive_depth`` entries that
    differ from the one before. Unreadable histories have depth 0.
    """
    parsed = latest.withColumn("_all", F.from_json("user_urls", HISTORY_BLOB)["urls"]["url"])
    parsed = parsed.withColumn("_urls", F.transform("_all", lambda u: F.trim(u)))
    changed = F.filter("_urls", lambda u, i: (i == 0) | ~u.eqNullSafe(F.get("_urls", i - 1)))
    sizes = {"raw_depth": F.size("_urls"), "distinct_depth": F.size(F.array_distinct(F.array_compact("_urls"))),
             "consecutive_depth": F.size(changed)}
    newest = F.reverse(F.slice("_all", -F.greatest(F.least(F.size("_all"), F.lit(n)), F.lit(1)), F.lit(n)))
    return parsed.select(*latest.columns, *[F.greatest(sizes[c], F.lit(0)).cast("long").alias(c) for c in DEPTHS],
                         F.when(F.size("_all") > 0, newest).alias("recent"))


def visit_depth(latest: DataFrame) -> DataFrame:
    """Raw, distinct and consecutive-repeat-free depth per user code of the latest history."""
    return history_summary(latest).select("user_code", *DEPTHS)


def recent_pages(history: DataFrame, n: int = 10) -> DataFrame:
    """URLs of each user's ``n`` highest-position entries, newest first.

    The rank filter is applied per task before the shuffle (window group
    limit), so a long history never travels whole.
    """
    newest = Window.partitionBy("user_code").orderBy(F.col("position").desc())
    top = history.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    g = top.groupBy("user_code").agg(F.sort_array(F.collect_list(F.struct("_r", "url"))).alias("_l"))
    return g.select("user_code", F.transform("_l", lambda e: e["url"]).alias("recent"),
                    F.size("_l").cast("int").alias("n"))


def lead_list(leads: DataFrame, summary: DataFrame, current_versions: DataFrame, plans: DataFrame,
              cfg: Config) -> DataFrame:
    """Lead list rows: current plan, depth, last ten pages and report-clock times."""
    off = cfg.report_offset_minutes
    plan_names = plans.select(F.col("plan_id").alias("_p_id"), "plan_name")
    current = (current_versions.select(F.col("email").alias("_v_email"), F.col("plan_id").alias("_v_plan"),
                                       F.col("last_login_date").alias("_v_login"))
               .join(plan_names, F.col("_v_plan") == F.col("_p_id"), "left"))
    hist = summary.select(F.col("user_code").alias("_h_code"), F.col("updated").alias("_h_updated"),
                          F.col("consecutive_depth").alias("_depth"), "recent")
    out = (leads.join(current, F.col("email") == F.col("_v_email"), "left")
           .join(hist, F.col("user_code") == F.col("_h_code"), "left"))
    show_login = ~blank(F.col("name")) & ~blank(F.col("email"))
    return out.select(
        "lead_id", "name", "email", "site", "plan_name",
        F.coalesce("_depth", F.lit(0)).cast("long").alias("depth"),
        "recent",
        to_local(F.col("created"), off).alias("created_local"),
        to_local(F.col("_h_updated"), off).alias("updated_local"),
        F.when(show_login, to_local(F.col("_v_login"), off)).alias("last_login_local"))


def sortable_leads(leads: DataFrame, summary: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Leads with the history depth and current plan id that users sort them by."""
    hist = summary.select(F.col("user_code").alias("_h_code"), F.col("consecutive_depth").alias("_depth"))
    current = subscriptions.where("current_active").select(F.col("email").alias("_v_email"), "plan_id")
    out = (leads.join(hist, F.col("user_code") == F.col("_h_code"), "left")
           .join(current, F.col("email") == F.col("_v_email"), "left"))
    return out.withColumn("depth", F.coalesce("_depth", F.lit(0))).drop("_h_code", "_v_email", "_depth")


def zone_label(timezone: Column) -> Column:
    return F.when(timezone.contains(":"), timezone).otherwise(F.lit("N/A"))


def location_profile(prospects: DataFrame) -> DataFrame:
    """Coordinates, zone label and an address as detailed as the known parts allow."""
    lat_lng = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                     F.concat_ws(", ", F.col("latitude").cast("string"), F.col("longitude").cast("string")))
    city, zipc, state, country = (F.col(c) for c in ("city", "zipcode", "state", "country"))
    full = known(city) & known(zipc) & known(state) & known(country)
    no_zip = known(city) & ~known(zipc) & known(state) & known(country)
    address = (F.when(full, F.concat_ws(", ", city, zipc, state, country))
               .when(no_zip, F.concat_ws(", ", city, state, country))
               .otherwise(F.lit("N/A")))
    return prospects.select("ip", "site", lat_lng.alias("lat_lng"),
                            zone_label(F.coalesce(F.col("timezone"), F.lit(""))).alias("zone"),
                            address.alias("address"))


def prospect_list(prospects: DataFrame, visit_rows: DataFrame, cfg: Config) -> DataFrame:
    """Prospect list rows with depth, zone label and report-clock times (also epoch ms).

    Depth and first/last arrival are partial aggregates over the visit rows.
    """
    off = cfg.report_offset_minutes
    v = visit_rows.groupBy(F.col("ip").alias("_v_ip"), F.col("site").alias("_v_site")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.min("received_at").alias("_v_created"),
        F.max("received_at").alias("_v_updated"))
    out = prospects.join(v, (F.col("ip") == F.col("_v_ip")) & (F.col("site") == F.col("_v_site")), "left")
    created_local = to_local(F.col("_v_created"), off)
    updated_local = to_local(F.col("_v_updated"), off)

    return out.select(
        "ip", "site", F.coalesce("n_visits", F.lit(0)).cast("long").alias("depth"),
        zone_label(F.coalesce(F.col("timezone"), F.lit(""))).alias("zone"),
        created_local.alias("created_local"), updated_local.alias("updated_local"),
        _epoch_ms(created_local).alias("created_ms"), _epoch_ms(updated_local).alias("updated_ms"))


def _epoch_ms(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def engaged_leads(leads: DataFrame, summary: DataFrame, threshold: int = 10) -> DataFrame:
    """Leads whose history depth (consecutive repeats removed) is above the threshold."""
    deep = summary.where(F.col("consecutive_depth") > threshold).select(
        F.col("user_code").alias("_h_code"), F.col("consecutive_depth").alias("depth"),
        F.col("updated").alias("last_activity"), F.col("created").alias("history_created"), "recent")
    return leads.join(deep, F.col("user_code") == F.col("_h_code")).select(
        "lead_id", "user_code", "depth", "last_activity", "history_created", "recent")


def _labelled_days(rows: DataFrame, keys: list[str], url: Column, time_text: Column,
                   home_hosts: Iterable[str]) -> DataFrame:
    parsed = (rows.withColumn("_t", parse_client_time(time_text)).where(F.col("_t").isNotNull())
              .withColumn("_label", page_label(F.trim(url), home_hosts))
              .withColumn("day", F.to_date("_t")))
    g = parsed.groupBy(*keys, "day").agg(
        F.sort_array(F.collect_list(F.struct("_t", "position", "_label")), asc=False).alias("_l"))
    per_key = Window.partitionBy(*keys)
    return (g.withColumn("labels", F.transform("_l", lambda e: e["_label"]))
            .withColumn("n_day", F.size("_l").cast("long"))
            .withColumn("n_total", F.sum("n_day").over(per_key).cast("long"))
            .drop("_l"))


def lead_timeline(leads: DataFrame, history: DataFrame, cfg: Config) -> DataFrame:
    """Labelled visits per lead user code and visitor-clock day, newest first."""
    codes = leads.where(F.col("user_code").isNotNull()).select(F.col("user_code").alias("_c")).distinct()
    rows = history.join(codes, F.col("user_code") == F.col("_c"), "left_semi")
    return _labelled_days(rows, ["user_code"], F.col("url"), F.col("lastmodified"), cfg.home_hosts).select(
        "user_code", "day", "labels", "n_day", "n_total")


def explode_prospect_history(visit_rows: DataFrame) -> DataFrame:
    """One row per kept visit of each prospect, position from 1 in seq order.

    Positions are assigned from the visit rows directly (never through the
    per-prospect list), so a prospect with a very large share of all hits is
    still numbered by many tasks.
    """
    from leadlytics.operators.ordering import group_positions

    return group_positions(visit_rows, ["ip", "site"], "seq").select("ip", "site", "position", "url", "visitdate")


def prospect_timeline(exploded: DataFrame, profile: DataFrame, cfg: Config) -> DataFrame:
    """Labelled visits per prospect and visitor-clock day, with its location profile."""
    days = _labelled_days(exploded, ["ip", "site"], F.col("url"), F.col("visitdate"), cfg.home_hosts)
    prof = profile.select(F.col("ip").alias("_p_ip"), F.col("site").alias("_p_site"), "zone", "address")
    out = days.join(prof, (F.col("ip") == F.col("_p_ip")) & (F.col("site") == F.col("_p_site")), "left")
    return out.select("ip", "site", "day", "labels", "n_day", "n_total", "zone", "address")


def event_timeline(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Product events per lead email and stored day, newest first, with active days."""
    emails = leads.where(F.col("email").isNotNull()).select(F.col("email").alias("_e")).distinct()
    rows = events.join(emails, F.col("email") == F.col("_e"), "left_semi").withColumn("day", F.to_date("created_at"))
    g = rows.groupBy("email", "day").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "event_id", "event_name")), asc=False).alias("_l"))
    return g.select("email", "day", F.transform("_l", lambda e: e["event_name"]).alias("events"),
                    F.size("_l").cast("long").alias("n_events"),
                    F.count(F.lit(1)).over(Window.partitionBy("email")).cast("long").alias("active_days"))


def neighbours(leads: DataFrame) -> DataFrame:
    """Previous (next higher) and next (next lower) lead id, wrapping around."""
    return wrap_neighbours(leads.select("lead_id"), "lead_id", higher="prev", lower="next")


def prospect_neighbours(prospects: DataFrame) -> DataFrame:
    """The next newer (prev) and next older (next) prospect by first hit, wrapping around."""
    return wrap_neighbours(prospects.select("first_seq"), "first_seq", higher="prev", lower="next")


def distinct_values(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Filter menus: known lead cities and countries, every event name."""
    def places(col: str) -> DataFrame:
        return (leads.where(F.col(col).isNotNull() & ~F.col(col).isin("", "-"))
                .select(F.lit(col).alias("kind"), F.col(col).alias("value")))

    names = events.where(F.col("event_name").isNotNull()).select(
        F.lit("event_name").alias("kind"), F.col("event_name").alias("value"))
    return places("city").unionByName(places("country")).unionByName(names).distinct()


def site_pages(catalog: DataFrame, site: str, cfg: Config) -> DataFrame:
    """A site's pages with labels, ranked by label ignoring case, then URL."""
    pages = catalog.where(F.col("site") == site).select("url", page_label(F.col("url"), cfg.home_hosts).alias("label"))
    return global_rank(pages, [F.lower("label").asc(), F.col("url").asc()]).select("url", "label", "rank")


def leads_by_code(leads: DataFrame, latest: DataFrame) -> DataFrame:
    """The lowest-id lead of each user code that has uploaded a history."""
    codes = latest.select(F.col("user_code").alias("_c"))
    first = (leads.where(F.col("user_code").isNotNull())
             .join(codes, F.col("user_code") == F.col("_c"), "left_semi")
             .groupBy("user_code").agg(F.min(F.struct("lead_id", "name", "email")).alias("_f")))
    return first.select("user_code", F.col("_f.lead_id").alias("lead_id"), F.col("_f.name").alias("name"),
                        F.col("_f.email").alias("email"))


def plan_catalog(plans: DataFrame, cfg: Config) -> DataFrame:
    """Report menus: the free plans, and the selectable (ranked, not Free) plans."""
    free = plans.where(F.col("plan_name").isin(list(cfg.free_plan_names))).withColumn("kind", F.lit("free"))
    selectable = (plans.where((F.col("plan_sequence") > 0) & (F.col("plan_name") != cfg.free_tier_name))
                  .withColumn("kind", F.lit("selectable")))
    return free.unionByName(selectable).select("kind", "plan_id", "plan_name", "plan_sequence")


# ---------------------------------------------------------------------------
# Audience segments
# ---------------------------------------------------------------------------


def _with_current(leads: DataFrame, current_versions: DataFrame, how: str) -> DataFrame:
    cur = current_versions.select(F.col("email").alias("_v_email"), F.col("plan_id").alias("plan_id"),
                                  F.col("last_login_date").alias("last_login_date"),
                                  F.lit(True).alias("_has_version"))
    return leads.join(cur, F.col("email") == F.col("_v_email"), how)


def never_logged_in(leads: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Leads without a current subscription, or whose current version never logged in."""
    out = _with_current(leads, current_versions, "left")
    return out.where(F.col("_has_version").isNull() | F.col("last_login_date").isNull()).select("lead_id", "email")


def dormant_paid(leads: DataFrame, current_versions: DataFrame, cfg: Config, days: int = 7,
                 as_of: str | None = None) -> DataFrame:
    """Leads on the classic paid plans with no login, or none since as_of's date - days."""
    cutoff = F.date_sub(F.to_date(F.lit(as_of or cfg.as_of).cast("timestamp_ntz")), days)
    out = _with_current(leads, current_versions, "inner").where(
        F.col("plan_id").isin(list(cfg.classic_paid_plan_ids))
        & (F.col("last_login_date").isNull() | (F.to_date("last_login_date") < cutoff)))
    return out.select("lead_id", "email", "plan_id", "last_login_date")


def no_login_since_signup(leads: DataFrame, current_versions: DataFrame, site: str) -> DataFrame:
    """Leads of a site created after their current version's last login, or never logged in."""
    out = _with_current(leads.where(F.col("site") == site), current_versions, "inner").where(
        F.col("last_login_date").isNull() | (F.col("created") > F.col("last_login_date")))
    return out.select("lead_id", "email", "created", "last_login_date")


def reminder_audience(engaged: DataFrame, leads: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` engaged leads with an email (lowest ids first) and a greeting line."""
    contact = leads.select(F.col("lead_id").alias("_l_id"), "email", "name")
    rows = (engaged.join(contact, F.col("lead_id") == F.col("_l_id"))
            .where(~blank(F.col("email"))))
    top = rows.orderBy("lead_id").limit(limit)
    return top.select("lead_id", "email", F.concat(F.lit("Hi "), F.coalesce("name", F.lit(""))).alias("greeting"))


def anonymous_vs_real(leads: DataFrame, cfg: Config) -> DataFrame:
    """Shares of anonymous (both placeholders) and real (neither) leads; mixed rows only in total."""
    anon = (F.col("name") == cfg.anonymous_name) & (F.col("email") == cfg.anonymous_email)
    real = (F.col("name") != cfg.anonymous_name) & (F.col("email") != cfg.anonymous_email)
    agg = leads.agg(F.count(F.lit(1)).alias("total"), F.count_if(anon).alias("anonymous"),
                    F.count_if(real).alias("real"))

    def pct(c: str) -> Column:
        return F.coalesce(F.round(F.try_divide(F.col(c) * 100.0, F.col("total")), 2), F.lit(0.0))

    return agg.select("total", "anonymous", "real", pct("anonymous").alias("anonymous_pct"),
                      pct("real").alias("real_pct"))


def local_created_between(df: DataFrame, start: str | dt.date, end: str | dt.date, cfg: Config,
                          column: str = "created") -> DataFrame:
    from leadlytics.functions.time import in_local_period

    return df.where(in_local_period(F.col(column), start, end, cfg.report_offset_minutes))
