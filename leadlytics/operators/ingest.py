"""Building the analytic tables from the landed logs.

Each builder computes, in one declarative plan, the end state that applying
the logs one beacon at a time in arrival (``seq``) order would produce.
Order-dependent rules are expressed as aggregates or windows over ``seq``:

* first touch and "before the pair became a lead" reduce to comparing the
  pair's first hit with its first lead, so prospects need one partial
  aggregate and no join of the raw hits;
* per-user high-water marks become a running maximum over uploads;
* as-of matches (logout to login, beacon to plan version) become a union of
  both feeds and the last known value before each row, found in stretches of
  the log so that no task holds all rows of a busy user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.text import blank, referrer_label
from leadlytics.functions.time import parse_client_time
from leadlytics.operators.clean import (
    GEO_COLUMNS, attach_geo, bot_list, clean_log, gate_private,
)
from leadlytics.operators.ordering import last_known, numeric_buckets
from leadlytics.sources.schemas import HISTORY_BLOB

# ---------------------------------------------------------------------------
# Visitors and leads
# ---------------------------------------------------------------------------


def hit_rows(hits: DataFrame, cfg: Config, dedupe: bool = True) -> DataFrame:
    """Gated page hits with the trimmed visitor address and lower-cased site.

    With ``dedupe=False`` re-deliveries stay in; callers that only take a
    minimum or a distinct set per key use that to skip a shuffle of the log.
    """
    rows = clean_log(hits, cfg, gated=True, redelivered=dedupe)
    return rows.select(
        "seq", "received_at",
        F.trim("clientip").alias("ip"),
        F.lower(F.trim("domain")).alias("site"),
        F.trim("url_visit").alias("url"),
        "lastmodified", "refer_url")


def non_bot_hits(hits: DataFrame, bots: DataFrame, cfg: Config, dedupe: bool = True) -> DataFrame:
    """Gated hits with a known address and site, deny-listed addresses removed."""
    rows = hit_rows(hits, cfg, dedupe).where(F.col("ip").isNotNull() & F.col("site").isNotNull())
    listed = bot_list(bots).withColumnRenamed("ip", "_bot_ip")
    return rows.join(listed, F.col("ip") == F.col("_bot_ip"), "left_anti")


def admitted_posts(submissions: DataFrame, cfg: Config) -> DataFrame:
    """Form posts that become leads, with the raw ``loginuser`` kept.

    A self-hosted post (``ostype`` 'os', any case) is rejected when a post with
    a lower seq has the same email and a SaaS-domain site. The earliest
    SaaS-domain post of an email is never itself rejected, so comparing with
    that one post's seq is exact.
    """
    posts = (clean_log(submissions, cfg, gated=True, redelivered=True)
             .withColumn("email", F.lower(F.trim("email")))
             .withColumn("site", F.lower(F.trim("domain"))))
    first_saas = (posts.where(F.col("email").isNotNull() & F.col("site").contains(cfg.saas_site))
                  .groupBy(F.col("email").alias("_saas_email"))
                  .agg(F.min("seq").alias("_first_saas_seq")))
    joined = posts.join(first_saas, F.col("email") == F.col("_saas_email"), "left")
    rejected = ((F.lower(F.trim("ostype")) == cfg.self_hosted_ostype)
                & (F.col("_first_saas_seq") < F.col("seq")))
    return joined.where(~F.coalesce(rejected, F.lit(False))).drop("_saas_email", "_first_saas_seq")


def without_known_customers(posts: DataFrame, leads: DataFrame | None, cfg: Config) -> DataFrame:
    """New form posts without the self-hosted ones whose email an earlier lead of a SaaS domain has."""
    if leads is None:
        return posts
    known = leads.where(F.col("site").contains(cfg.saas_site)).select(F.col("email").alias("_known")).distinct()
    return posts.join(known, (F.lower(F.trim("email")) == F.col("_known"))
                      & (F.lower(F.trim("ostype")) == cfg.self_hosted_ostype), "left_anti")


LEAD_COLUMNS = ("lead_id", "user_code", "site", "referrer", "name", "email", "phone", "want_to_start",
                "typeapps", "description", "ip", "page_name", "created") + GEO_COLUMNS


def build_leads(submissions: DataFrame, ip_ranges: DataFrame, cfg: Config, keep_login: bool = False) -> DataFrame:
    """Lead table: every admitted post, referrer normalised, geography added."""
    posts = admitted_posts(submissions, cfg).select(
        F.col("seq").alias("lead_id"),
        F.col("usr_code").alias("user_code"),
        "site",
        referrer_label(F.col("refer")).alias("referrer"),
        "name", "email", "phone", "want_to_start", "typeapps",
        F.col("about").alias("description"),
        F.trim("loc").alias("ip"),
        "page_name",
        F.col("received_at").alias("created"),
        "loginuser")
    leads = attach_geo(posts, "ip", ip_ranges)
    cols = list(LEAD_COLUMNS) + (["loginuser"] if keep_login else [])
    return leads.select(*cols)


def first_lead_per_pair(leads: DataFrame) -> DataFrame:
    """Lowest lead seq per (ip, site): the moment a visitor pair became a lead."""
    return (leads.where(F.col("ip").isNotNull() & F.col("site").isNotNull())
            .groupBy(F.col("ip").alias("_l_ip"), F.col("site").alias("_l_site"))
            .agg(F.min("lead_id").alias("_first_lead_seq")))


PROSPECT_COLUMNS = ("ip", "site", "first_seq", "url", "referrer", "created") + GEO_COLUMNS + ("hostname", "org")


def build_prospects(hits: DataFrame, leads: DataFrame, bots: DataFrame, ip_ranges: DataFrame,
                    cfg: Config) -> DataFrame:
    """First-touch row per (ip, site), ignoring hits made once the pair is a lead.

    A pair has a kept hit exactly when its first hit precedes its first lead,
    and then the first kept hit is the first hit. So the raw hits go through a
    single partially aggregated ``groupBy`` (safe for a gateway address that
    sends a large share of all hits) and only one row per pair is joined.
    """
    rows = non_bot_hits(hits, bots, cfg, dedupe=False)
    first = (rows.groupBy("ip", "site")
             .agg(F.min(F.struct("seq", "url", "refer_url", "received_at")).alias("_f")))
    pairs = first.join(first_lead_per_pair(leads),
                       (F.col("ip") == F.col("_l_ip")) & (F.col("site") == F.col("_l_site")), "left")
    kept = pairs.where(F.col("_first_lead_seq").isNull() | (F.col("_f.seq") < F.col("_first_lead_seq")))
    prospects = kept.select(
        "ip", "site",
        F.col("_f.seq").alias("first_seq"),
        F.col("_f.url").alias("url"),
        referrer_label(F.col("_f.refer_url")).alias("referrer"),
        F.col("_f.received_at").alias("created"))
    return attach_geo(prospects, "ip", ip_ranges, GEO_COLUMNS + ("hostname", "org")).select(*PROSPECT_COLUMNS)


def exposed_prospects(hits: DataFrame, leads: DataFrame, bots: DataFrame, patterns: Sequence[str],
                      cfg: Config) -> DataFrame:
    """Prospects (ip, site, created) with flags ``_x0``, ``_x1``, ...: did a kept visit's URL contain that pattern.

    A pattern was seen before the pair became a lead exactly when its first
    matching hit precedes the first lead, so one partial aggregate over the
    log answers all patterns.
    """
    seen = [F.min(F.when(F.col("url").contains(p), F.col("seq"))).alias(f"_x{i}") for i, p in enumerate(patterns)]
    first = non_bot_hits(hits, bots, cfg, dedupe=False).groupBy("ip", "site").agg(
        F.min(F.struct("seq", "received_at")).alias("_f"), *seen)
    pairs = first.join(first_lead_per_pair(leads),
                       (F.col("ip") == F.col("_l_ip")) & (F.col("site") == F.col("_l_site")), "left")

    def kept(seq: Column) -> Column:
        return seq.isNotNull() & (F.col("_first_lead_seq").isNull() | (seq < F.col("_first_lead_seq")))

    return pairs.where(kept(F.col("_f.seq"))).select(
        "ip", "site", F.col("_f.received_at").alias("created"),
        *[kept(F.col(f"_x{i}")).alias(f"_x{i}") for i in range(len(patterns))])


def prospect_hits(hits: DataFrame, leads: DataFrame, bots: DataFrame, cfg: Config) -> DataFrame:
    """The hits build_prospects keeps: non-bot, made before the pair's first lead.

    Re-deliveries are still present; consumers remove them by ``seq``.
    """
    rows = non_bot_hits(hits, bots, cfg, dedupe=False)
    joined = rows.join(first_lead_per_pair(leads),
                       (F.col("ip") == F.col("_l_ip")) & (F.col("site") == F.col("_l_site")), "left")
    return (joined.where(F.col("_first_lead_seq").isNull() | (F.col("seq") < F.col("_first_lead_seq")))
            .drop("_l_ip", "_l_site", "_first_lead_seq"))


#: The log is cut into this many stretches, in each of which a prospect's visits are listed before its lists are joined.
VISIT_STRETCHES = 32
#: A user's posts and beacons are matched in this many stretches of the log.
SCAN_STRETCHES = 16


def visit_stretches(hits: DataFrame, leads: DataFrame, bots: DataFrame, cfg: Config) -> DataFrame:
    """Ordered visit lists per prospect and stretch of the log.

    No task sorts all visits of a busy gateway. Copies of one beacon stand next
    to each other in the seq-sorted list, so comparing each entry with the one
    before it removes re-deliveries without a separate shuffle of the log.
    """
    rows = prospect_hits(hits, leads, bots, cfg).withColumn("stretch", numeric_buckets(hits, "seq", VISIT_STRETCHES))
    grouped = rows.groupBy("ip", "site", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("seq", "url", F.col("lastmodified").alias("visitdate")))).alias("_all"),
        F.min("received_at").alias("created"),
        F.max("received_at").alias("updated"))
    first_copy = F.filter("_all", lambda v, i: (i == 0) | (v["seq"] != F.get("_all", i - 1)["seq"]))
    visits = F.transform(first_copy, lambda v: F.struct(v["url"].alias("url"), v["visitdate"].alias("visitdate")))
    return grouped.select("ip", "site", "stretch", visits.alias("visits"), "created", "updated")


def join_stretches(stretches: DataFrame) -> DataFrame:
    """One visit list per prospect, its stretches joined in order."""
    grouped = stretches.groupBy("ip", "site").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "visits"))).alias("_s"),
        F.min("created").alias("created"), F.max("updated").alias("updated"))
    joined = grouped.withColumn("visits", F.flatten(F.transform("_s", lambda s: s["visits"])))
    return joined.select("ip", "site", "visits", F.size("visits").cast("long").alias("n_visits"), "created", "updated")


def build_prospect_visits(hits: DataFrame, leads: DataFrame, bots: DataFrame, cfg: Config) -> DataFrame:
    """Ordered visit list per prospect with first and last arrival time."""
    return join_stretches(visit_stretches(hits, leads, bots, cfg))


def prospect_visit_rows(hits: DataFrame, leads: DataFrame, bots: DataFrame, cfg: Config) -> DataFrame:
    """Kept prospect hits as rows (one per seq), for reports that only filter or count."""
    return prospect_hits(hits, leads, bots, cfg).dropDuplicates(["seq"]).select(
        "ip", "site", "seq", "url", F.col("lastmodified").alias("visitdate"), "received_at")


# ---------------------------------------------------------------------------
# Browsing histories and page visits
# ---------------------------------------------------------------------------


def clean_uploads(uploads: DataFrame, cfg: Config) -> DataFrame:
    """History uploads with a user code, private traffic dropped."""
    return (gate_private(uploads, cfg).where(F.col("usr_code").isNotNull())
            .select(F.col("usr_code").alias("user_code"), "seq", "received_at",
                    F.col("usr_pages").alias("blob")))


def login_resets(leads_with_login: DataFrame, cfg: Config) -> DataFrame:
    """A lead posted while logged in resets that code's history to the login page."""
    stamp = F.date_format("created", "yyyy-MM-dd HH:mm:ss")
    blob = F.concat(F.lit('{"urls":[{"url":"' + cfg.login_page_url + '","lastmodified":"'), stamp, F.lit('"}]}'))
    return (leads_with_login.where(~blank(F.col("loginuser")) & F.col("user_code").isNotNull())
            .select("user_code", F.col("lead_id").alias("seq"), F.col("created").alias("received_at"),
                    blob.alias("blob")))


def latest_history(uploads: DataFrame, leads_with_login: DataFrame, cfg: Config) -> DataFrame:
    """Newest history blob per user code (last write wins), with login resets.

    ``created`` survives later uploads but not a reset: it is the arrival of
    the latest reset, else of the first upload.
    """
    writes = (clean_uploads(uploads, cfg).withColumn("_reset", F.lit(False))
              .unionByName(login_resets(leads_with_login, cfg).withColumn("_reset", F.lit(True))))
    g = writes.groupBy("user_code").agg(
        F.max(F.struct("seq", "blob", "received_at")).alias("_last"),
        F.max(F.when(F.col("_reset"), F.struct("seq", "received_at"))).alias("_last_reset"),
        F.min(F.when(~F.col("_reset"), F.struct("seq", "received_at"))).alias("_first_upload"))
    return g.select(
        "user_code",
        F.col("_last.blob").alias("user_urls"),
        F.coalesce(F.col("_last_reset.received_at"), F.col("_first_upload.received_at")).alias("created"),
        F.col("_last.received_at").alias("updated"),
        F.col("_last.seq").alias("last_seq"))


def explode_blob(df: DataFrame, blob_col: str, keys: list[str]) -> DataFrame:
    """One row per history entry with its 1-based position; bad blobs give no rows."""
    parsed = df.select(*keys, F.posexplode(F.from_json(F.col(blob_col), HISTORY_BLOB)["urls"]).alias("_pos", "_e"))
    return parsed.select(*keys, (F.col("_pos") + 1).cast("int").alias("position"),
                         F.col("_e.url").alias("url"), F.col("_e.lastmodified").alias("lastmodified"))


def explode_lead_history(latest: DataFrame) -> DataFrame:
    """Entries of each user's latest snapshot, incomplete ones flagged, not dropped."""
    rows = explode_blob(latest, "user_urls", ["user_code"])
    return rows.withColumn("incomplete", blank(F.col("url")) | blank(F.col("lastmodified")))


def upload_entries(uploads: DataFrame, cfg: Config) -> DataFrame:
    """Entries of every cleaned upload, keyed by (user_code, upload seq, position)."""
    ups = clean_uploads(uploads, cfg)
    return explode_blob(ups.withColumnRenamed("seq", "upload_seq"), "blob", ["user_code", "upload_seq"])


def newest_lead_site(leads: DataFrame) -> DataFrame:
    """Site of each user code's lead with the highest lead_id."""
    return (leads.where(F.col("user_code").isNotNull()).groupBy("user_code")
            .agg(F.max_by("site", "lead_id").alias("lead_site")))


def build_page_catalog(uploads: DataFrame, leads: DataFrame, cfg: Config) -> DataFrame:
    """One page per distinct trimmed history URL, owned by its first visitor's newest lead site.

    ``page_id`` is a 64-bit hash of the URL: stable across reruns and needing
    no global numbering step.
    """
    entries = (upload_entries(uploads, cfg)
               .where(~blank(F.col("url")) & ~blank(F.col("lastmodified")))
               .select(F.trim("url").alias("url"), "upload_seq", "position", "user_code"))
    first = entries.groupBy("url").agg(F.min(F.struct("upload_seq", "position", "user_code")).alias("_f"))
    owners = newest_lead_site(leads)
    cat = first.join(owners, F.col("_f.user_code") == owners["user_code"], "left")
    return cat.select(F.xxhash64("url").alias("page_id"), "url", F.col("lead_site").alias("site"),
                      F.col("_f.user_code").alias("first_user"))


def new_page_visits(uploads: DataFrame, catalog: DataFrame, cfg: Config) -> DataFrame:
    """Incremental visit facts: entries later than the user's high-water mark.

    The mark after an upload is the maximum (time, position) appended so far,
    which equals the running maximum of each earlier upload's own largest
    valid entry. So one window over per-upload maxima replaces the sequential
    replay, and rerunning on the same logs gives the same rows.
    """
    entries = (upload_entries(uploads, cfg)
               .withColumn("visited_at", parse_client_time(F.col("lastmodified")))
               .where(~blank(F.col("url")) & F.col("visited_at").isNotNull())
               .withColumn("url", F.trim("url")))
    per_upload = (entries.groupBy("user_code", "upload_seq")
                  .agg(F.max(F.struct("visited_at", "position")).alias("_top")))
    before = Window.partitionBy("user_code").orderBy("upload_seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_upload.withColumn("_mark", F.max("_top").over(before)).drop("_top")
    fresh = (entries.join(marks, ["user_code", "upload_seq"])
             .where(F.col("_mark").isNull() | (F.struct("visited_at", "position") > F.col("_mark"))))
    pages = catalog.select(F.col("url").alias("_c_url"), F.col("site"))
    return (fresh.join(pages, F.col("url") == F.col("_c_url"), "left")
            .select("user_code", "upload_seq", "position", "url", "site", "visited_at"))


def history_visits(latest: DataFrame, leads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Complete entries of each user's latest snapshot; ``kept`` tells which of them are page visits.

    An entry is none when its user has no lead and its URL has no catalogue site.
    """
    entries = (explode_lead_history(latest)
               .where(~F.col("incomplete"))
               .select("user_code", "position", F.trim("url").alias("url"),
                       parse_client_time(F.col("lastmodified")).alias("visited_at")))
    pages = catalog.select(F.col("url").alias("_c_url"), "site")
    lead_codes = leads.where(F.col("user_code").isNotNull()).select(F.col("user_code").alias("_lc")).distinct()
    out = (entries.join(pages, F.col("url") == F.col("_c_url"), "left")
           .join(lead_codes.withColumn("_has_lead", F.lit(True)), F.col("user_code") == F.col("_lc"), "left"))
    kept = F.col("_has_lead").isNotNull() | F.col("site").isNotNull()
    return out.select("user_code", "position", "url", "site", "visited_at", kept.alias("kept"))


def backfill_page_visits(latest: DataFrame, leads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Full rebuild of page visits from each user's latest snapshot.

    The result is a replacement, so a rerun never duplicates visits.
    """
    return history_visits(latest, leads, catalog).where("kept").drop("kept")


def encode_paths(visits: DataFrame) -> DataFrame:
    """One ordered page list per user code with the site of its last page."""
    g = visits.groupBy("user_code").agg(
        F.sort_array(F.collect_list(F.struct("position", "url"))).alias("_p"),
        F.max_by("site", "position").alias("last_site"))
    return g.select("user_code", F.transform("_p", lambda e: e["url"]).alias("path"),
                    F.size("_p").cast("int").alias("n_pages"), "last_site")


# ---------------------------------------------------------------------------
# Product events, payments, plans and sessions
# ---------------------------------------------------------------------------


def build_events(events: DataFrame, cfg: Config) -> DataFrame:
    """Product-event facts stamped with arrival time; distinct seqs stay distinct."""
    return clean_log(events, cfg, gated=True, redelivered=True).select(
        F.col("seq").alias("event_id"),
        F.lower(F.trim("email_id")).alias("email"),
        "event_name", "event_refer",
        F.col("received_at").alias("created_at"))


def payment_problem(purchases: DataFrame) -> DataFrame:
    """Each payment notice with the reason it cannot be stored, NULL when valid."""
    reason = (F.when(blank(F.col("addon_type")), F.lit("missing addon_type"))
              .when(blank(F.col("buyername")), F.lit("missing buyername"))
              .when(blank(F.col("buyeremail")), F.lit("missing buyeremail")))
    return purchases.withColumn("reason", reason)


def build_payments(purchases: DataFrame) -> DataFrame:
    """Add-on payments needing type, buyer name and email; arrival time is the payment time."""
    return payment_problem(purchases).where(F.col("reason").isNull()).select(
        F.col("seq").alias("payment_id"), F.col("buyername").alias("buyer_name"),
        F.lower(F.trim("buyeremail")).alias("buyer_email"), "addon_type",
        F.col("received_at").alias("payment_on"))


def plan_posts(changes: DataFrame) -> DataFrame:
    """Plan-change posts with a normalised email and parsed dates."""
    return (changes.withColumn("email", F.lower(F.trim("email"))).where(F.col("email").isNotNull())
            .withColumn("signed_up_ts", parse_client_time(F.col("signed_up_date")))
            .withColumn("last_login_ts", parse_client_time(F.col("last_login_date"))))


SUBSCRIPTION_COLUMNS = ("id", "email", "name", "plan_id", "plan_status", "user_type", "current_active",
                        "upgrade_status", "downgrade_status", "signed_up_date", "last_login_date", "created")


def subscription_history(changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Type-2 plan history per email.

    A post opens a version when it is the email's first or changes the plan.
    Only the email's last version is current and only it carries an upgrade or
    downgrade flag (equal rank counts as a downgrade). Name and dates on every
    version come from the email's last post.
    """
    return plan_versions(plan_posts(changes), plans, scan_stretch(changes))


def scan_stretch(log: DataFrame) -> Column:
    """Stretch of the log that a ``seq`` lies in; earlier and later ones count to the first and last stretch."""
    return numeric_buckets(log, "seq", SCAN_STRETCHES)


def plan_versions(posts: DataFrame, plans: DataFrame, stretch: Column) -> DataFrame:
    """Plan history of cleaned posts. Versions found earlier may stand in for the posts they came from."""
    posts = posts.withColumn("_plan", F.struct("plan_id"))
    posts = last_known(posts, ["email"], "seq", "_plan", "_before", stretch, inclusive=False)
    # The post before a version has the plan of the version before.
    opens = F.col("_before").isNull() | ~F.col("plan_id").eqNullSafe(F.col("_before.plan_id"))
    latest = posts.groupBy(F.col("email").alias("_email")).agg(
        F.max_by(F.struct("name", "signed_up_ts", "last_login_ts"), "seq").alias("_last"), F.max(F.when(opens, F.col("seq"))).alias("_current"))
    rank = lambda name: plans.select(F.col("plan_id").alias(f"_{name}_plan"), F.coalesce("plan_sequence", F.lit(0)).alias(f"_{name}"))
    versions = (posts.where(opens).join(latest, F.col("email") == F.col("_email"))
                .join(rank("rank"), F.col("plan_id") == F.col("_rank_plan"), "left")
                .join(rank("prev_rank"), F.col("_before.plan_id") == F.col("_prev_rank_plan"), "left")
                .withColumn("current_active", F.col("seq") == F.col("_current")))
    has_prev = F.col("current_active") & F.col("_before").isNotNull()
    higher = F.coalesce("_rank", F.lit(0)) > F.coalesce("_prev_rank", F.lit(0))
    return versions.select(
        F.col("seq").alias("id"), "email",
        F.col("_last.name").alias("name"),
        "plan_id", "plan_status", "user_type", "current_active",
        (has_prev & higher).alias("upgrade_status"), (has_prev & ~higher).alias("downgrade_status"),
        F.col("_last.signed_up_ts").alias("signed_up_date"),
        F.col("_last.last_login_ts").alias("last_login_date"),
        F.col("received_at").alias("created"))


def login_rows(logins: DataFrame, cfg: Config) -> DataFrame:
    return gate_private(logins, cfg).select(
        "seq", F.lower(F.trim("email_id")).alias("email"), "user_id",
        parse_client_time(F.col("last_login")).alias("t"))


def logout_rows(logouts: DataFrame, cfg: Config) -> DataFrame:
    return gate_private(logouts, cfg).select(
        "seq", F.lower(F.trim("email_id")).alias("email"), "user_id",
        parse_client_time(F.col("last_logout_date")).alias("t"))


def build_sessions(logins: DataFrame, logouts: DataFrame, cfg: Config) -> DataFrame:
    """Login sessions closed by the matching logout.

    A logout applies to the newest earlier login of the same (user id, email);
    of several logouts for one login the last wins. The as-of match is a union
    of both feeds and the last login known at each logout.
    """
    return pair_sessions(login_rows(logins, cfg), logout_rows(logouts, cfg), scan_stretch(logins)).drop("closed")


def pair_sessions(li: DataFrame, lo: DataFrame, stretch: Column) -> DataFrame:
    """Sessions of cleaned logins and logouts; ``closed`` tells whether any logout applies."""
    lo = lo.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
    feed = (li.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
            .select("user_id", "email", "seq", F.col("seq").alias("_login"), F.lit(None).cast("timestamp_ntz").alias("_out"))
            .unionByName(lo.select("user_id", "email", "seq", F.lit(None).cast("long").alias("_login"),
                                   F.col("t").alias("_out"))))
    matched = last_known(feed, ["user_id", "email"], "seq", "_login", "_target", stretch)
    closes = (matched.where(F.col("_login").isNull() & F.col("_target").isNotNull())
              .groupBy("_target").agg(F.max_by("_out", "seq").alias("last_logout")))
    sessions = li.join(closes, F.col("seq") == F.col("_target"), "left")
    return sessions.select(
        F.col("seq").alias("id"), "email", F.col("user_id").alias("osuser_id"),
        F.col("t").alias("last_login"), "last_logout",
        F.expr("timestampdiff(SECOND, t, last_logout)").cast("long").alias("session_duration"),
        F.col("_target").isNotNull().alias("closed"))


def stamp_activity(subscriptions: DataFrame, changes: DataFrame, logins: DataFrame, logouts: DataFrame,
                   cfg: Config) -> DataFrame:
    """Plan versions with last login and logout from the session feeds.

    A beacon writes onto the email's version with the highest id below its seq.
    Plan-change posts overwrite last login on every existing version, so for a
    version the competing write is the email's last post; the higher seq wins.
    """
    versions = subscriptions.select("id", "email")
    beacons = (login_rows(logins, cfg).withColumn("_kind", F.lit("login"))
               .unionByName(logout_rows(logouts, cfg).withColumn("_kind", F.lit("logout")))
               .where(F.col("email").isNotNull()))
    feed = (versions.select("email", F.col("id").alias("seq"), F.col("id").alias("_version"),
                            F.lit(None).cast("string").alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("t"))
            .unionByName(beacons.select("email", "seq", F.lit(None).cast("long").alias("_version"), "_kind", "t")))
    matched = (last_known(feed, ["email"], "seq", "_version", "_target", scan_stretch(logins))
               .where(F.col("_kind").isNotNull() & F.col("_target").isNotNull()))
    writes = matched.groupBy("_target").agg(
        F.max_by(F.struct("seq", "t"), F.when(F.col("_kind") == "login", F.col("seq"))).alias("_login"),
        F.max_by("t", F.when(F.col("_kind") == "logout", F.col("seq"))).alias("last_logout_date"))
    last_post = plan_posts(changes).groupBy(F.col("email").alias("_p_email")).agg(F.max("seq").alias("_post_seq"))
    out = (subscriptions.join(writes, F.col("id") == F.col("_target"), "left")
           .join(last_post, F.col("email") == F.col("_p_email"), "left"))
    stamped = F.when(F.col("_login.seq") > F.col("_post_seq"), F.col("_login.t")).otherwise(F.col("last_login_date"))
    cols = [stamped.alias("last_login_date") if c == "last_login_date" else F.col(c) for c in SUBSCRIPTION_COLUMNS]
    return out.select(*cols, "last_logout_date")


def append_page_visits(uploads: DataFrame, stored: DataFrame | None, catalog: DataFrame, cfg: Config) -> DataFrame:
    """Visits to append from newly landed uploads, resuming from stored high-water marks.

    ``stored`` is the page-visit table written so far (or None). Each user's
    mark starts at the largest (time, position) already stored and then runs
    over the new uploads exactly as in ``new_page_visits``; uploads already
    reflected in the table are skipped, so a rerun appends nothing twice.
    """
    if stored is None:
        return new_page_visits(uploads, catalog, cfg)
    done = stored.select(F.col("user_code").alias("_s_code"), F.col("upload_seq").alias("_s_seq")).distinct()
    marks = stored.groupBy(F.col("user_code").alias("_m_code")).agg(
        F.max(F.struct("visited_at", "position")).alias("_stored"), F.max("upload_seq").alias("_last_seq"))
    entries = (upload_entries(uploads, cfg)
               .withColumn("visited_at", parse_client_time(F.col("lastmodified")))
               .where(~blank(F.col("url")) & F.col("visited_at").isNotNull())
               .withColumn("url", F.trim("url"))
               .join(marks, F.col("user_code") == F.col("_m_code"), "left")
               .where(F.col("_last_seq").isNull() | (F.col("upload_seq") > F.col("_last_seq"))))
    per_upload = (entries.groupBy("user_code", "upload_seq")
                  .agg(F.max(F.struct("visited_at", "position")).alias("_top"), F.first("_stored").alias("_stored")))
    before = Window.partitionBy("user_code").orderBy("upload_seq").rowsBetween(Window.unboundedPreceding, -1)
    running = per_upload.withColumn("_mark", F.max("_top").over(before))
    seeded = running.select("user_code", "upload_seq",
                            F.when(F.col("_stored").isNull(), F.col("_mark"))
                            .when(F.col("_mark").isNull(), F.col("_stored"))
                            .otherwise(F.greatest("_mark", "_stored")).alias("_mark"))
    new = (entries.drop("_stored", "_last_seq", "_m_code").join(seeded, ["user_code", "upload_seq"])
           .where(F.col("_mark").isNull() | (F.struct("visited_at", "position") > F.col("_mark"))))
    pages = catalog.select(F.col("url").alias("_c_url"), F.col("site"))
    out = (new.join(pages, F.col("url") == F.col("_c_url"), "left")
           .select("user_code", "upload_seq", "position", "url", "site", "visited_at"))
    return out.join(done, (F.col("user_code") == F.col("_s_code")) & (F.col("upload_seq") == F.col("_s_seq")),
                    "left_anti")
