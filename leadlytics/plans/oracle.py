"""Reference SQL for the reports that plain SQL can state.

Each statement runs in DuckDB over views named after the landed tables. They
restate the report definitions directly (first kept hit per pair, newest
earlier login per logout, ...) rather than the Spark plans, and the tests
compare each report with its statement. Reports whose output depends on
generated ids, run-time state or approximation have no statement.
"""

from __future__ import annotations

from leadlytics.config import DEFAULT_CONFIG as CFG
from leadlytics.functions.ip import _range_bounds

_DOTTED = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
_CLIENT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_BLOB_TYPE = '{"urls":[{"url":"VARCHAR","lastmodified":"VARCHAR"}]}'
OFF = f"INTERVAL {CFG.report_offset_minutes} MINUTE"


def _ipnum(x: str) -> str:
    s = f"trim({x})"
    o = [f"TRY_CAST(regexp_extract({s}, '{_DOTTED}', {i}) AS BIGINT)" for i in range(1, 5)]
    valid = " AND ".join([f"regexp_matches({s}, '{_DOTTED}')"] + [f"{v} <= 255" for v in o])
    return f"(CASE WHEN {valid} THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END)"


def _private(x: str) -> str:
    n = _ipnum(x)
    parts = " OR ".join(f"{n} BETWEEN {lo} AND {hi}" for lo, hi in
                        (_range_bounds(a, p) for a, p in CFG.private_ranges))
    return f"(CASE WHEN {n} IS NOT NULL THEN ({parts}) END)"


def _public(x: str) -> str:
    return f"(NOT coalesce({_private(x)}, false))"


def _ts(x: str) -> str:
    r = f"replace({x}, '/', '-')"
    return f"(CASE WHEN regexp_matches({r}, '{_CLIENT}') THEN try_strptime({r}, '%Y-%m-%d %H:%M:%S') END)"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def _urls(x: str) -> str:
    return f"(CASE WHEN json_valid({x}) THEN try(from_json({x}, '{_BLOB_TYPE}')).urls END)"


def _referrer(x: str) -> str:
    host = f"lower(regexp_extract({x}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?([^/?:]*)', 1))"
    return (f"(CASE WHEN {host} = 't.co' THEN 'Twitter' "
            f"WHEN {host} = 'facebook.com' OR ends_with({host}, '.facebook.com') THEN 'Facebook' ELSE {x} END)")


def _label(x: str) -> str:
    base = f"split_part(regexp_replace({x}, '/+$', ''), '/', -1)"
    homes = ", ".join(f"'{h}'" for h in CFG.home_hosts)
    return (f"(CASE WHEN {base} IN ({homes}) THEN 'Home' WHEN ends_with({base}, '.php') "
            f"THEN left({base}, length({base}) - 4) ELSE {base} END)")


def _geo(alias: str, extra: str = "") -> str:
    cols = ["country_code", "country", "state", "city", "zipcode", "latitude", "longitude", "timezone"]
    return ", ".join(f"{alias}.{c}" for c in cols) + extra


def _local_between(col: str, start: str, end: str) -> str:
    return f"(CAST({col} + {OFF} AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')"


BASE_TABLES_SQL = f"""
posts AS (
  SELECT DISTINCT ON (seq) *, lower(trim(email)) AS email_n, lower(trim(domain)) AS site_n
  FROM lead_submissions WHERE {_public('remote_ip')}),
saas_first AS (
  SELECT email_n, min(seq) AS first_saas FROM posts
  WHERE email_n IS NOT NULL AND contains(site_n, '{CFG.saas_site}') GROUP BY email_n),
admitted AS (
  SELECT p.* FROM posts p LEFT JOIN saas_first s ON p.email_n = s.email_n
  WHERE NOT coalesce(lower(trim(p.ostype)) = 'os' AND s.first_saas < p.seq, false)),
leads_all AS (
  SELECT a.seq AS lead_id, a.usr_code AS user_code, a.site_n AS site, {_referrer('a.refer')} AS referrer,
         a.name, a.email_n AS email, a.phone, a.want_to_start, a.typeapps, a.about AS description,
         trim(a.loc) AS ip, a.page_name, a.received_at AS created, {_geo('g')}, a.loginuser
  FROM admitted a LEFT JOIN ip_ranges g ON {_ipnum('a.loc')} BETWEEN g.ip_from_num AND g.ip_to_num),
ext_leads AS (
  SELECT * FROM leads_all WHERE ip IS NOT NULL AND ip NOT IN (SELECT trim(ip) FROM internal_ips)),
hits_ok AS (
  SELECT seq, received_at, trim(clientip) AS ip, lower(trim(domain)) AS site, trim(url_visit) AS url,
         lastmodified, refer_url
  FROM hit_beacons
  WHERE {_public('remote_ip')} AND trim(clientip) IS NOT NULL AND lower(trim(domain)) IS NOT NULL
    AND trim(clientip) NOT IN (SELECT trim(ip) FROM bot_ips WHERE ip IS NOT NULL)),
lead_pairs AS (
  SELECT ip, site, min(lead_id) AS first_lead FROM leads_all
  WHERE ip IS NOT NULL AND site IS NOT NULL GROUP BY ip, site),
kept_hits AS (
  SELECT DISTINCT ON (h.seq) h.* FROM hits_ok h
  LEFT JOIN lead_pairs l ON h.ip = l.ip AND h.site = l.site
  WHERE l.first_lead IS NULL OR h.seq < l.first_lead),
prospects_all AS (
  SELECT f.ip, f.site, f.seq AS first_seq, f.url, {_referrer('f.refer_url')} AS referrer,
         f.received_at AS created, {_geo('g', ', g.hostname, g.org')}
  FROM (SELECT * FROM kept_hits QUALIFY row_number() OVER (PARTITION BY ip, site ORDER BY seq) = 1) f
  LEFT JOIN ip_ranges g ON {_ipnum('f.ip')} BETWEEN g.ip_from_num AND g.ip_to_num),
ext_prospects AS (
  SELECT * FROM prospects_all WHERE ip IS NOT NULL AND ip NOT IN (SELECT trim(ip) FROM internal_ips)),
uploads_ok AS (
  SELECT usr_code AS user_code, seq, received_at, usr_pages AS blob FROM history_uploads
  WHERE {_public('remote_ip')} AND usr_code IS NOT NULL),
writes AS (
  SELECT user_code, seq, received_at, blob, false AS is_reset FROM uploads_ok
  UNION ALL
  SELECT user_code, lead_id, created,
         '{{"urls":[{{"url":"{CFG.login_page_url}","lastmodified":"' || strftime(created, '%Y-%m-%d %H:%M:%S') || '"}}]}}',
         true
  FROM leads_all WHERE NOT {_blank('loginuser')} AND user_code IS NOT NULL),
latest AS (
  SELECT w.user_code, w.blob AS user_urls,
         coalesce((SELECT max_by(r.received_at, r.seq) FROM writes r WHERE r.user_code = w.user_code AND r.is_reset),
                  (SELECT min_by(u.received_at, u.seq) FROM writes u WHERE u.user_code = w.user_code AND NOT u.is_reset))
           AS created,
         w.received_at AS updated, w.seq AS last_seq
  FROM writes w QUALIFY row_number() OVER (PARTITION BY w.user_code ORDER BY w.seq DESC) = 1),
lead_hist AS (
  SELECT user_code, position, e.url AS url, e.lastmodified AS lastmodified,
         ({_blank('e.url')} OR {_blank('e.lastmodified')}) AS incomplete
  FROM (SELECT user_code, CAST(generate_subscripts(urls, 1) AS INTEGER) AS position, unnest(urls) AS e
        FROM (SELECT user_code, {_urls('user_urls')} AS urls FROM latest))),
upload_entries AS (
  SELECT user_code, upload_seq, position, e.url AS url, e.lastmodified AS lastmodified
  FROM (SELECT user_code, seq AS upload_seq, CAST(generate_subscripts(urls, 1) AS INTEGER) AS position,
               unnest(urls) AS e
        FROM (SELECT user_code, seq, {_urls('blob')} AS urls FROM uploads_ok))),
lead_site AS (
  SELECT user_code, site FROM leads_all WHERE user_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY lead_id DESC) = 1),
catalog AS (
  SELECT f.url, s.site, f.user_code AS first_user
  FROM (SELECT trim(url) AS url, user_code FROM upload_entries
        WHERE NOT {_blank('url')} AND NOT {_blank('lastmodified')}
        QUALIFY row_number() OVER (PARTITION BY trim(url) ORDER BY upload_seq, position) = 1) f
  LEFT JOIN lead_site s ON s.user_code = f.user_code),
page_visits AS (
  SELECT h.user_code, h.position, trim(h.url) AS url, c.site, {_ts('h.lastmodified')} AS visited_at
  FROM lead_hist h LEFT JOIN catalog c ON c.url = trim(h.url)
  WHERE NOT h.incomplete
    AND (c.site IS NOT NULL OR h.user_code IN (SELECT user_code FROM leads_all WHERE user_code IS NOT NULL))),
events_all AS (
  SELECT DISTINCT ON (seq) seq AS event_id, lower(trim(email_id)) AS email, event_name, event_refer,
         received_at AS created_at
  FROM product_events WHERE {_public('remote_ip')}),
payments_all AS (
  SELECT seq AS payment_id, buyername AS buyer_name, lower(trim(buyeremail)) AS buyer_email, addon_type,
         received_at AS payment_on
  FROM addon_purchases
  WHERE NOT {_blank('addon_type')} AND NOT {_blank('buyername')} AND NOT {_blank('buyeremail')}),
pposts AS (
  SELECT *, lower(trim(email)) AS em, {_ts('signed_up_date')} AS su, {_ts('last_login_date')} AS ll
  FROM plan_changes WHERE lower(trim(email)) IS NOT NULL),
pmarked AS (
  SELECT *, lag(plan_id) OVER (PARTITION BY em ORDER BY seq) AS prev_plan,
         row_number() OVER (PARTITION BY em ORDER BY seq) AS n
  FROM pposts),
plast AS (
  SELECT em, name, su, ll FROM pposts QUALIFY row_number() OVER (PARTITION BY em ORDER BY seq DESC) = 1),
pversions AS (
  SELECT m.*, coalesce(p.plan_sequence, 0) AS rnk FROM pmarked m LEFT JOIN plans p ON p.plan_id = m.plan_id
  WHERE m.n = 1 OR m.plan_id IS DISTINCT FROM m.prev_plan),
pflags AS (
  SELECT *, lag(rnk) OVER (PARTITION BY em ORDER BY seq) AS prev_rank,
         (lead(seq) OVER (PARTITION BY em ORDER BY seq)) IS NULL AS is_current
  FROM pversions),
subs AS (
  SELECT v.seq AS id, v.em AS email, l.name, v.plan_id, v.plan_status, v.user_type,
         v.is_current AS current_active,
         coalesce(v.is_current AND v.prev_rank IS NOT NULL AND v.rnk > v.prev_rank, false) AS upgrade_status,
         coalesce(v.is_current AND v.prev_rank IS NOT NULL AND v.rnk <= v.prev_rank, false) AS downgrade_status,
         l.su AS signed_up_date, l.ll AS last_login_date, v.received_at AS created
  FROM pflags v JOIN plast l ON l.em = v.em),
li AS (
  SELECT seq, lower(trim(email_id)) AS em, user_id, {_ts('last_login')} AS t
  FROM login_beacons WHERE {_public('remote_ip')}),
lo AS (
  SELECT seq, lower(trim(email_id)) AS em, user_id, {_ts('last_logout_date')} AS t
  FROM logout_beacons WHERE {_public('remote_ip')}),
lo_target AS (
  SELECT lo.seq, lo.t,
         (SELECT max(li.seq) FROM li WHERE li.user_id = lo.user_id AND li.em = lo.em AND li.seq < lo.seq) AS target
  FROM lo WHERE lo.user_id IS NOT NULL AND lo.em IS NOT NULL),
closes AS (
  SELECT target, t AS last_logout FROM lo_target WHERE target IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target ORDER BY seq DESC) = 1),
sessions_all AS (
  SELECT li.seq AS id, li.em AS email, li.user_id AS osuser_id, li.t AS last_login, c.last_logout,
         date_diff('second', li.t, c.last_logout) AS session_duration
  FROM li LEFT JOIN closes c ON c.target = li.seq),
beacons AS (
  SELECT seq, em, 'login' AS kind, t FROM li WHERE em IS NOT NULL
  UNION ALL SELECT seq, em, 'logout', t FROM lo WHERE em IS NOT NULL),
btarget AS (
  SELECT b.*, (SELECT max(s.id) FROM subs s WHERE s.email = b.em AND s.id < b.seq) AS vid FROM beacons b),
login_w AS (
  SELECT vid, seq, t FROM btarget WHERE kind = 'login' AND vid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq DESC) = 1),
logout_w AS (
  SELECT vid, t FROM btarget WHERE kind = 'logout' AND vid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq DESC) = 1),
stamped AS (
  SELECT s.id, s.email, s.name, s.plan_id, s.plan_status, s.user_type, s.current_active, s.upgrade_status,
         s.downgrade_status, s.signed_up_date,
         CASE WHEN lw.seq > (SELECT max(p.seq) FROM pposts p WHERE p.em = s.email AND p.seq >= s.id)
              THEN lw.t
              ELSE (SELECT arg_max_null(p.ll, p.seq) FROM pposts p WHERE p.em = s.email AND p.seq >= s.id) END
           AS last_login_date,
         low.t AS last_logout_date, s.created
  FROM subs s LEFT JOIN login_w lw ON lw.vid = s.id LEFT JOIN logout_w low ON low.vid = s.id),
current_stamped AS (SELECT * FROM stamped WHERE current_active)
"""


def _with(final: str) -> str:
    return "WITH " + BASE_TABLES_SQL.strip() + "\n" + final.strip()


LEAD_COLUMNS_SQL = ("lead_id, user_code, site, referrer, name, email, phone, want_to_start, typeapps, description, "
                    "ip, page_name, created, country_code, country, state, city, zipcode, latitude, longitude, "
                    "timezone")

BUILD_LEADS_SQL = _with(f"SELECT {LEAD_COLUMNS_SQL} FROM leads_all")
BUILD_PROSPECTS_SQL = _with("SELECT * FROM prospects_all")
LATEST_HISTORY_SQL = _with("SELECT * FROM latest")
EXPLODE_LEAD_HISTORY_SQL = _with("SELECT * FROM lead_hist")
BACKFILL_PAGE_VISITS_SQL = _with("SELECT * FROM page_visits")
BUILD_EVENTS_SQL = _with("SELECT * FROM events_all")
BUILD_PAYMENTS_SQL = _with("SELECT * FROM payments_all")
SUBSCRIPTION_HISTORY_SQL = _with("SELECT * FROM subs")
BUILD_SESSIONS_SQL = _with("SELECT * FROM sessions_all")
STAMP_ACTIVITY_SQL = _with("SELECT id, email, plan_id, current_active, last_login_date, last_logout_date FROM stamped")

BUILD_PROSPECT_VISITS_SQL = _with("""
SELECT ip, site, list({'url': url, 'visitdate': lastmodified} ORDER BY seq) AS visits, count(*) AS n_visits,
       min(received_at) AS created, max(received_at) AS updated
FROM kept_hits GROUP BY ip, site""")

NEW_PAGE_VISITS_SQL = _with(f"""
, entries AS (
  SELECT user_code, upload_seq, position, trim(url) AS url, {_ts('lastmodified')} AS visited_at
  FROM upload_entries WHERE NOT {_blank('url')} AND {_ts('lastmodified')} IS NOT NULL),
tops AS (
  SELECT user_code, upload_seq, max({{'t': visited_at, 'p': position}}) AS top FROM entries GROUP BY ALL),
marks AS (
  SELECT user_code, upload_seq,
         max(top) OVER (PARTITION BY user_code ORDER BY upload_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark
  FROM tops)
SELECT e.user_code, e.upload_seq, e.position, e.url, c.site, e.visited_at
FROM entries e JOIN marks m USING (user_code, upload_seq) LEFT JOIN catalog c ON c.url = e.url
WHERE m.mark IS NULL OR {{'t': e.visited_at, 'p': e.position}} > m.mark""")

ENCODE_PATHS_SQL = _with("""
SELECT user_code, list(url ORDER BY position) AS path, CAST(count(*) AS INTEGER) AS n_pages,
       arg_max_null(site, position) AS last_site
FROM page_visits GROUP BY user_code""")

LAND_BEACONS_SQL = "\n UNION ALL ".join(
    f"""SELECT '{t}' AS log, count(*) AS rows, count(*) - count(DISTINCT seq) AS redelivered,
       {f"count(DISTINCT CASE WHEN coalesce({_private('remote_ip')}, false) THEN seq END)" if gated else "0"} AS private,
       count(DISTINCT seq) - {f"count(DISTINCT CASE WHEN coalesce({_private('remote_ip')}, false) THEN seq END)" if gated else "0"} AS accepted
FROM {t}""" for t, gated in (("hit_beacons", True), ("lead_submissions", True), ("history_uploads", True),
                            ("product_events", True), ("addon_purchases", False), ("plan_changes", False),
                            ("login_beacons", True), ("logout_beacons", True)))

DROP_PRIVATE_TRAFFIC_SQL = "\n UNION ALL ".join(
    f"""SELECT '{t}' AS log, count(DISTINCT CASE WHEN {_private('remote_ip')} = false THEN seq END) AS kept,
       count(DISTINCT CASE WHEN {_private('remote_ip')} THEN seq END) AS dropped FROM {t}"""
    for t in ("hit_beacons", "lead_submissions", "history_uploads", "product_events", "login_beacons",
              "logout_beacons"))

EXCLUDE_INTERNAL_SQL = _with("SELECT lead_id, ip FROM ext_leads")

DROP_BOTS_SQL = f"""
SELECT DISTINCT ON (seq) seq, clientip FROM hit_beacons
WHERE {_public('remote_ip')}
  AND (clientip IS NULL OR trim(clientip) NOT IN (SELECT trim(ip) FROM bot_ips WHERE ip IS NOT NULL))"""

NORMALIZE_REFERRERS_SQL = f"SELECT DISTINCT ON (seq) seq, {_referrer('refer_url')} AS referrer FROM hit_beacons"

ENRICH_GEO_SQL = f"""
SELECT d.ip, {_ipnum('d.ip')} AS ip_num, g.range_id, g.country_code, g.country, g.city, g.timezone, g.org
FROM (SELECT DISTINCT trim(clientip) AS ip FROM hit_beacons WHERE trim(clientip) IS NOT NULL) d
LEFT JOIN ip_ranges g ON {_ipnum('d.ip')} BETWEEN g.ip_from_num AND g.ip_to_num"""

EXPLODE_PROSPECT_HISTORY_SQL = _with("""
SELECT ip, site, CAST(row_number() OVER (PARTITION BY ip, site ORDER BY seq) AS INTEGER) AS position, url,
       lastmodified AS visitdate
FROM kept_hits""")

LABEL_PAGES_SQL = _with(f"SELECT url, {_label('url')} AS label FROM catalog")

VISIT_DEPTH_SQL = _with("""
, marked AS (
  SELECT user_code, trim(url) AS u,
         (row_number() OVER w = 1 OR trim(url) IS DISTINCT FROM lag(trim(url)) OVER w) AS changed
  FROM lead_hist WINDOW w AS (PARTITION BY user_code ORDER BY position))
SELECT l.user_code, coalesce(count(m.user_code), 0) AS raw_depth, count(DISTINCT m.u) AS distinct_depth,
       count(*) FILTER (WHERE m.changed) AS consecutive_depth
FROM latest l LEFT JOIN marked m ON m.user_code = l.user_code GROUP BY l.user_code""")


def _offset_minutes(x: str) -> str:
    pat = "^([+-])(\\d{2}):(\\d{2})$"
    return (f"(CASE WHEN regexp_matches({x}, '{pat}') THEN "
            f"(CASE WHEN regexp_extract({x}, '{pat}', 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(regexp_extract({x}, '{pat}', 2) AS INTEGER) * 60 + CAST(regexp_extract({x}, '{pat}', 3) AS INTEGER)) END)")


VISITOR_TIME_TO_UTC_SQL = _with(f"""
, offs AS (
  SELECT user_code, timezone AS tz FROM leads_all WHERE user_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY lead_id DESC) = 1)
SELECT v.user_code, v.position, v.visited_at, o.tz AS "offset",
       v.visited_at - to_minutes(CAST({_offset_minutes('o.tz')} AS BIGINT)) AS visited_utc
FROM page_visits v LEFT JOIN offs o ON o.user_code = v.user_code""")

LOCATION_PROFILE_SQL = _with("""
SELECT ip, site,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
            THEN CAST(latitude AS VARCHAR) || ', ' || CAST(longitude AS VARCHAR) END AS lat_lng,
       CASE WHEN contains(coalesce(timezone, ''), ':') THEN timezone ELSE 'N/A' END AS zone,
       CASE WHEN coalesce(city, '-') <> '-' AND coalesce(zipcode, '-') <> '-' AND coalesce(state, '-') <> '-'
                 AND coalesce(country, '-') <> '-' THEN city || ', ' || zipcode || ', ' || state || ', ' || country
            WHEN coalesce(city, '-') <> '-' AND coalesce(zipcode, '-') = '-' AND coalesce(state, '-') <> '-'
                 AND coalesce(country, '-') <> '-' THEN city || ', ' || state || ', ' || country
            ELSE 'N/A' END AS address
FROM prospects_all""")

IN_PERIOD_SQL = _with(f"""
SELECT lead_id, CAST(created + {OFF} AS DATE) AS local_day FROM leads_all
WHERE {_local_between('created', '2024-03-01', '2024-03-31')}""")

DAILY_LEAD_CALENDAR_SQL = _with(f"""
SELECT CAST(d AS DATE) AS day, count(l.lead_id) AS leads
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
LEFT JOIN ext_leads l ON CAST(l.created + {OFF} AS DATE) = CAST(d AS DATE)
GROUP BY 1""")

DISTINCT_VALUES_SQL = _with("""
SELECT DISTINCT 'city' AS kind, city AS value FROM leads_all WHERE city IS NOT NULL AND city NOT IN ('', '-')
UNION SELECT DISTINCT 'country', country FROM leads_all WHERE country IS NOT NULL AND country NOT IN ('', '-')
UNION SELECT DISTINCT 'event_name', event_name FROM events_all WHERE event_name IS NOT NULL""")

PLAN_CATALOG_SQL = """
SELECT 'free' AS kind, plan_id, plan_name, plan_sequence FROM plans WHERE plan_name IN ('Free', 'Free Trial Expired')
UNION ALL
SELECT 'selectable', plan_id, plan_name, plan_sequence FROM plans WHERE plan_sequence > 0 AND plan_name <> 'Free'"""

SEARCH_LEADS_SQL = _with("""
SELECT lead_id FROM leads_all
WHERE contains(lower(name), 'nad') OR contains(lower(email), 'nad') OR contains(lower(user_code), 'nad')
   OR contains(lower(site), 'nad') OR contains(lower(referrer), 'nad') OR contains(lower(city), 'nad')
   OR contains(lower(country), 'nad') OR contains(lower(page_name), 'nad')""")

FILTER_COLUMNS_SQL = _with("""
SELECT lead_id, name, country, page_name FROM leads_all
WHERE contains(lower(name), 'ar') AND contains(lower(country), 'india') AND contains(lower(page_name), 'signup')""")

FILTER_SCOPE_SQL = _with(f"""
SELECT l.lead_id, CAST(l.created + {OFF} AS DATE) AS created_day, CAST(h.updated + {OFF} AS DATE) AS updated_day
FROM leads_all l LEFT JOIN latest h ON h.user_code = l.user_code
WHERE l.site = '{CFG.community_site}'
  AND (CAST(l.created + {OFF} AS DATE) BETWEEN DATE '2024-12-25' AND DATE '2024-12-31'
       OR CAST(h.updated + {OFF} AS DATE) BETWEEN DATE '2024-12-25' AND DATE '2024-12-31')
  AND l.city IS NOT NULL AND l.city NOT IN ('', '-')""")

SORT_PAGE_SQL = _with(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_ipnum('ip')} ASC NULLS LAST, lead_id) AS rank, lead_id, ip FROM leads_all)
WHERE rank BETWEEN 41 AND 60""")

LISTING_COUNTS_SQL = _with(f"""
SELECT 'leads' AS listing, count(*) AS total, count(*) FILTER (WHERE site = '{CFG.community_site}') AS matching
FROM ext_leads
UNION ALL
SELECT 'prospects', count(*), count(*) FILTER (WHERE site = '{CFG.community_site}') FROM prospects_all""")

_CONSECUTIVE_DEPTH = """
, marked AS (
  SELECT user_code, (row_number() OVER w = 1 OR trim(url) IS DISTINCT FROM lag(trim(url)) OVER w) AS changed
  FROM lead_hist WINDOW w AS (PARTITION BY user_code ORDER BY position)),
depth AS (SELECT user_code, count(*) FILTER (WHERE changed) AS depth FROM marked GROUP BY user_code),
recent AS (
  SELECT user_code, list(url ORDER BY position DESC) AS recent FROM (
    SELECT * FROM lead_hist QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY position DESC) <= 10)
  GROUP BY user_code)"""

LEAD_LIST_SQL = _with(_CONSECUTIVE_DEPTH + f"""
SELECT l.lead_id, l.name, l.email, l.site, p.plan_name, coalesce(d.depth, 0) AS depth, r.recent,
       l.created + {OFF} AS created_local, h.updated + {OFF} AS updated_local,
       CASE WHEN NOT {_blank('l.name')} AND NOT {_blank('l.email')} THEN c.last_login_date + {OFF} END
         AS last_login_local
FROM ext_leads l
LEFT JOIN current_stamped c ON c.email = l.email
LEFT JOIN plans p ON p.plan_id = c.plan_id
LEFT JOIN latest h ON h.user_code = l.user_code
LEFT JOIN depth d ON d.user_code = l.user_code
LEFT JOIN recent r ON r.user_code = l.user_code""")

ENGAGED_LEADS_SQL = _with(_CONSECUTIVE_DEPTH + """
SELECT l.lead_id, l.user_code, d.depth, h.updated AS last_activity, h.created AS history_created, r.recent
FROM ext_leads l JOIN depth d ON d.user_code = l.user_code
LEFT JOIN latest h ON h.user_code = l.user_code LEFT JOIN recent r ON r.user_code = l.user_code
WHERE d.depth > 10""")

RECENT_PAGES_SQL = _with(_CONSECUTIVE_DEPTH + " SELECT user_code, recent, CAST(len(recent) AS INTEGER) AS n FROM recent")

REMINDER_AUDIENCE_SQL = _with(_CONSECUTIVE_DEPTH + """
SELECT l.lead_id, l.email, 'Hi ' || coalesce(l.name, '') AS greeting
FROM ext_leads l JOIN depth d ON d.user_code = l.user_code
WHERE d.depth > 10 AND NOT (l.email IS NULL OR trim(l.email) = '')
ORDER BY l.lead_id LIMIT 50""")

PROSPECT_LIST_SQL = _with(f"""
, v AS (SELECT ip, site, count(*) AS n, min(received_at) AS created, max(received_at) AS updated
        FROM kept_hits GROUP BY ip, site)
SELECT p.ip, p.site, coalesce(v.n, 0) AS depth,
       CASE WHEN contains(coalesce(p.timezone, ''), ':') THEN p.timezone ELSE 'N/A' END AS zone,
       v.created + {OFF} AS created_local, v.updated + {OFF} AS updated_local,
       epoch_ms(v.created + {OFF}) AS created_ms, epoch_ms(v.updated + {OFF}) AS updated_ms
FROM ext_prospects p LEFT JOIN v ON v.ip = p.ip AND v.site = p.site""")

LEAD_TIMELINE_SQL = _with(f"""
, e AS (
  SELECT user_code, position, {_ts('lastmodified')} AS t, {_label('trim(url)')} AS label FROM lead_hist
  WHERE {_ts('lastmodified')} IS NOT NULL
    AND user_code IN (SELECT user_code FROM leads_all WHERE user_code IS NOT NULL))
SELECT user_code, CAST(t AS DATE) AS day, list(label ORDER BY t DESC, position DESC) AS labels,
       count(*) AS n_day, sum(count(*)) OVER (PARTITION BY user_code) AS n_total
FROM e GROUP BY user_code, CAST(t AS DATE)""")

EVENT_TIMELINE_SQL = _with("""
, e AS (SELECT * FROM events_all WHERE email IN (SELECT email FROM leads_all WHERE email IS NOT NULL))
SELECT email, CAST(created_at AS DATE) AS day, list(event_name ORDER BY created_at DESC, event_id DESC) AS events,
       count(*) AS n_events, count(*) OVER (PARTITION BY email) AS active_days
FROM e GROUP BY email, CAST(created_at AS DATE)""")

NEIGHBOURS_SQL = _with("""
, s AS (SELECT DISTINCT lead_id FROM ext_leads)
SELECT x.lead_id,
       coalesce((SELECT min(y.lead_id) FROM s y WHERE y.lead_id > x.lead_id), (SELECT min(lead_id) FROM s)) AS prev,
       coalesce((SELECT max(y.lead_id) FROM s y WHERE y.lead_id < x.lead_id), (SELECT max(lead_id) FROM s)) AS "next"
FROM s x""")

SITE_PAGES_SQL = _with(f"""
SELECT url, label, row_number() OVER (ORDER BY lower(label), url) AS rank FROM (
  SELECT url, {_label('url')} AS label FROM catalog WHERE site = '{CFG.community_site}')""")

LEADS_BY_CODE_SQL = _with("""
SELECT user_code, lead_id, name, email FROM leads_all
WHERE user_code IN (SELECT user_code FROM latest)
QUALIFY row_number() OVER (PARTITION BY user_code ORDER BY lead_id) = 1""")

NEVER_LOGGED_IN_SQL = _with("""
SELECT l.lead_id, l.email FROM ext_leads l LEFT JOIN current_stamped c ON c.email = l.email
WHERE c.id IS NULL OR c.last_login_date IS NULL""")

DORMANT_PAID_SQL = _with("""
SELECT l.lead_id, l.email, c.plan_id, c.last_login_date FROM ext_leads l JOIN current_stamped c ON c.email = l.email
WHERE c.plan_id IN (5, 10, 12) AND (c.last_login_date IS NULL OR CAST(c.last_login_date AS DATE) < DATE '2024-12-24')""")

NO_LOGIN_SINCE_SIGNUP_SQL = _with(f"""
SELECT l.lead_id, l.email, l.created, c.last_login_date FROM leads_all l JOIN current_stamped c ON c.email = l.email
WHERE l.site = '{CFG.saas_site}' AND (c.last_login_date IS NULL OR l.created > c.last_login_date)""")

ANONYMOUS_VS_REAL_SQL = _with(f"""
, s AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE name = 'anonymous' AND email = 'anonymous@example.com') AS anonymous,
         count(*) FILTER (WHERE name <> 'anonymous' AND email <> 'anonymous@example.com') AS "real"
  FROM ext_leads WHERE site = '{CFG.saas_site}' AND {_local_between('created', '2024-01-01', '2024-06-30')})
SELECT total, anonymous, "real",
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * anonymous / total, 2) END AS anonymous_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * "real" / total, 2) END AS real_pct
FROM s""")

_PATHS = f"""
, vp AS (
  SELECT user_code, list(url ORDER BY visited_at, position) AS path, list(visited_at ORDER BY visited_at, position) AS times
  FROM page_visits
  WHERE site = '{CFG.community_site}' AND visited_at IS NOT NULL
    AND CAST(visited_at AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    AND user_code IN (SELECT user_code FROM ext_leads WHERE site = '{CFG.community_site}')
  GROUP BY user_code),
ij AS (
  SELECT *, list_position(path, 'https://product.example.org/add-on') AS i,
         len(path) + 1 - list_position(list_reverse(path), 'https://product.example.org/checkout.php') AS j,
         list_position(list_reverse(path), 'https://product.example.org/checkout.php') AS jr
  FROM vp),
sliced AS (
  SELECT user_code, path[i:j] AS path, times[i:j] AS times FROM ij
  WHERE coalesce(i, 0) > 0 AND coalesce(jr, 0) > 0 AND i < j),
freq AS (SELECT array_to_string(path, ' > ') AS path_text, count(*) AS visitors, CAST(max(len(path)) AS INTEGER) AS steps
         FROM sliced GROUP BY 1),
steps_by_day AS (
  SELECT array_to_string(path, ' > ') AS path_text, user_code, CAST(t AS DATE) AS day, list(u ORDER BY k) AS pages
  FROM (SELECT path, user_code, unnest(path) AS u, unnest(times) AS t, generate_subscripts(path, 1) AS k FROM sliced)
  GROUP BY 1, 2, 3)"""

VISITOR_PATHS_SQL = _with(_PATHS + " SELECT * FROM vp")
SLICE_PATHS_SQL = _with(_PATHS + " SELECT * FROM sliced")
PATH_FREQUENCY_SQL = _with(_PATHS + " SELECT * FROM freq")
PATH_STEPS_BY_DAY_SQL = _with(_PATHS + " SELECT * FROM steps_by_day")
PATH_REPORT_SQL = _with(_PATHS + """
SELECT f.path_text, f.visitors, f.steps, (SELECT count(*) FROM steps_by_day s WHERE s.path_text = f.path_text)
       AS visitor_days
FROM freq f WHERE f.visitors > 5""")

LEGACY_PATH_COUNTS_SQL = _with(f"""
, enc AS (
  SELECT user_code, list(url ORDER BY position) AS path, arg_max_null(site, position) AS last_site
  FROM page_visits GROUP BY user_code),
g AS (SELECT path, count(*) AS visitors, min(user_code) AS sample_user FROM enc
      WHERE last_site = '{CFG.community_site}' GROUP BY path),
ij AS (
  SELECT *, list_position(path, 'https://product.example.org/add-on') AS i,
         list_position(list_reverse(path), 'https://product.example.org/checkout.php') AS jr FROM g)
SELECT array_to_string(path, ' > ') AS whole_text, array_to_string(path[i:len(path) + 1 - jr], ' > ') AS sliced_text,
       visitors, sample_user
FROM ij WHERE coalesce(i, 0) > 0 AND coalesce(jr, 0) > 0 AND i < len(path) + 1 - jr""")

PAGE_POPULARITY_SQL = _with(f"""
SELECT url, {_label('url')} AS label, count(*) AS views, count(DISTINCT user_code) AS users,
       CASE WHEN count(*) >= 500 THEN 'High' WHEN count(*) >= 200 THEN 'Medium' ELSE 'Low' END AS band,
       row_number() OVER (ORDER BY count(*) DESC, url) AS rank
FROM page_visits
WHERE site = '{CFG.community_site}'
  AND visited_at BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-06-30 23:59:59'
GROUP BY url""")

_JAN_COMMUNITY = f"site = '{CFG.community_site}' AND {_local_between('created', '2024-01-01', '2024-01-31')}"

CONVERSION_FUNNEL_SQL = _with(f"""
, c AS (
  SELECT (SELECT count(*) FROM ext_prospects WHERE {_JAN_COMMUNITY}) AS p,
         count(*) AS l,
         count(*) FILTER (WHERE contains(h.user_urls, 'https://product.example.org/add-on')) AS a,
         count(*) FILTER (WHERE contains(h.user_urls, 'Clicked add-on checkout button')) AS k
  FROM ext_leads l LEFT JOIN latest h ON h.user_code = l.user_code WHERE {_JAN_COMMUNITY.replace('created', 'l.created').replace('site =', 'l.site =')})
SELECT 1 AS step_no, 'prospects' AS step, p AS count, CAST(NULL AS DOUBLE) AS pct FROM c
UNION ALL SELECT 2, 'leads', l, CASE WHEN p = 0 THEN NULL ELSE round(100.0 * l / p, 2) END FROM c
UNION ALL SELECT 3, 'addon', a, CASE WHEN l = 0 THEN NULL ELSE round(100.0 * a / l, 2) END FROM c
UNION ALL SELECT 4, 'checkout', k, CASE WHEN a = 0 THEN NULL ELSE round(100.0 * k / a, 2) END FROM c""")

BRANCHING_FUNNEL_SQL = _with(f"""
, c AS (
  SELECT count(*) AS l,
         count(*) FILTER (WHERE contains(h.user_urls, 'https://product.example.org/services')) AS s,
         count(*) FILTER (WHERE contains(h.user_urls, 'Offer: Setup Help - 399 one time')) AS o1,
         count(*) FILTER (WHERE contains(h.user_urls, 'Offer: Standard Care - 699 one time')) AS o2,
         count(*) FILTER (WHERE contains(h.user_urls, 'Offer: Premium Care - 1499 per year')) AS o3
  FROM ext_leads l LEFT JOIN latest h ON h.user_code = l.user_code WHERE {_JAN_COMMUNITY.replace('created', 'l.created').replace('site =', 'l.site =')})
SELECT 'leads' AS step, CAST(NULL AS VARCHAR) AS parent, l AS count, CAST(NULL AS DOUBLE) AS pct FROM c
UNION ALL SELECT 'services', 'leads', s, CASE WHEN l = 0 THEN NULL ELSE round(100.0 * s / l, 2) END FROM c
UNION ALL SELECT 'setup_help', 'services', o1, CASE WHEN s = 0 THEN NULL ELSE round(100.0 * o1 / s, 2) END FROM c
UNION ALL SELECT 'standard_care', 'services', o2, CASE WHEN s = 0 THEN NULL ELSE round(100.0 * o2 / s, 2) END FROM c
UNION ALL SELECT 'premium_care', 'services', o3, CASE WHEN s = 0 THEN NULL ELSE round(100.0 * o3 / s, 2) END FROM c""")

_PAIRS = f"""
, pairs AS (
  SELECT l.lead_id, v.id AS version_id, v.plan_id
  FROM ext_leads l JOIN subs v ON v.email = l.email
  WHERE l.site IN ('{CFG.saas_site}', '{CFG.saas_app_site}') AND {_local_between('l.created', '2024-01-01', '2024-03-31')}
    AND v.plan_status = 'Active' AND v.user_type = 'Owner' AND v.current_active
    AND {_local_between('v.signed_up_date', '2024-01-01', '2024-03-31')})"""

SIGNUP_PLAN_SPLIT_SQL = _with(_PAIRS + """
SELECT count(*) FILTER (WHERE plan_id IN (SELECT plan_id FROM plans WHERE plan_name IN ('Free', 'Free Trial Expired')))
         AS free,
       count(*) FILTER (WHERE plan_id IS NULL OR plan_id NOT IN
                        (SELECT plan_id FROM plans WHERE plan_name IN ('Free', 'Free Trial Expired'))) AS paid
FROM pairs""")

PLAN_CONVERSIONS_SQL = _with(_PAIRS + """
SELECT p.plan_id, n.plan_name, count(*) AS conversions FROM pairs p LEFT JOIN plans n ON n.plan_id = p.plan_id
GROUP BY p.plan_id, n.plan_name""")

_EXPOSURE = f"""
, pin AS (SELECT * FROM ext_prospects WHERE {_local_between('created', '2024-01-01', '2024-03-31')}),
lin AS (SELECT * FROM ext_leads WHERE {_local_between('created', '2024-01-01', '2024-03-31')})"""


def _exposed(pattern: str) -> str:
    return (f"(SELECT count(*) FROM pin WHERE EXISTS (SELECT 1 FROM kept_hits k WHERE k.ip = pin.ip "
            f"AND k.site = pin.site AND contains(k.url, '{pattern}')))")


AB_SIGNUPS_SQL = _with(_EXPOSURE + f"""
SELECT 'A' AS arm, {_exposed('product.example.com/signup')} AS exposed,
       (SELECT count(*) FROM lin WHERE page_name = 'signup') AS signups
UNION ALL
SELECT 'B', {_exposed('product.example.com/signup?alter=a')}, (SELECT count(*) FROM lin WHERE page_name = 'signup_abtest')""")


def _landing_rows() -> str:
    rows = [("signup", "product.example.com/signup", "inline", ("signup", "signupabtest"))]
    for page, pat in (("home_a", "product.example.com/"), ("home_b", "product.example.com/?ref=b"),
                      ("pricing", "product.example.com/pricing")):
        rows += [(page, pat, "inline", (f"{page}_signup",)), (page, pat, "popup", (f"{page}_signup_popup",)),
                 (page, pat, "exit popup", (f"{page}_signup_exitpopup",))]
    out = []
    for page, pat, placement, names in rows:
        in_list = ", ".join(f"'{n}'" for n in names)
        out.append(f"SELECT '{page}' AS page, '{placement}' AS placement, {_exposed(pat)} AS exposed, "
                   f"(SELECT count(*) FROM lin WHERE page_name IN ({in_list})) AS signups")
    return "\nUNION ALL ".join(out)


LANDING_CONVERSIONS_SQL = _with(_EXPOSURE + _landing_rows())

ADDON_BUYERS_SQL = _with(f"""
SELECT payment_id, buyer_name, buyer_email, addon_type, payment_on,
       row_number() OVER (ORDER BY payment_on DESC, payment_id DESC) AS rank, count(*) OVER () AS n_total
FROM payments_all WHERE {_local_between('payment_on', '2024-01-01', '2024-01-31')}""")

DAILY_SITE_DIGEST_SQL = _with(f"""
SELECT s.site, count(l.lead_id) AS leads
FROM (VALUES {", ".join(f"('{x}')" for x in CFG.sites)}) s(site)
LEFT JOIN ext_leads l ON l.site = s.site AND CAST(l.created + {OFF} AS DATE) = DATE '2024-12-31'
GROUP BY s.site""")

COHORT_GRID_SQL = _with(f"""
, tagged AS (
  SELECT 'prospects' AS metric, created + {OFF} AS t FROM ext_prospects WHERE site = '{CFG.community_site}'
  UNION ALL SELECT 'leads', created + {OFF} FROM ext_leads WHERE site = '{CFG.community_site}'
  UNION ALL SELECT 'payments', payment_on + {OFF} FROM payments_all),
cells AS (
  SELECT date_trunc('month', t) AS month, metric, (day(t) - 1) // 7 + 1 AS w, count(*) AS n
  FROM tagged WHERE year(t) = 2024 GROUP BY ALL),
grid AS (
  SELECT CAST(m AS DATE) AS month, metric
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m),
       (VALUES ('prospects'), ('leads'), ('payments'), ('key_events'), ('paid_owners')) v(metric))
SELECT g.month, g.metric,
       {", ".join(f"CASE WHEN g.metric IN ('key_events', 'paid_owners') THEN NULL ELSE coalesce(sum(c.n) FILTER (WHERE c.w = {w}), 0) END AS w{w}" for w in range(1, 6))},
       CASE WHEN g.metric IN ('key_events', 'paid_owners') THEN 0 ELSE coalesce(sum(c.n), 0) END AS total
FROM grid g LEFT JOIN cells c ON c.month = g.month AND c.metric = g.metric
GROUP BY g.month, g.metric""")

MONTHLY_VISITORS_SQL = _with(f"""
SELECT CAST(m AS DATE) AS month, count(p.ip) AS prospects
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m)
LEFT JOIN ext_prospects p ON p.site = '{CFG.saas_site}' AND date_trunc('month', p.created + {OFF}) = m
GROUP BY 1""")

KEY_ACTIVITY_SQL = _with(f"""
SELECT event_name, count(*) AS events FROM events_all
WHERE NOT {_blank('event_name')} AND NOT {_blank('event_refer')}
  AND {_local_between('created_at', '2024-03-08', '2024-03-14')}
GROUP BY event_name""")

EVENT_BREAKDOWN_SQL = _with("""
SELECT event_name, event_refer, count(*) AS events, sum(count(*)) OVER (PARTITION BY event_name) AS name_total
FROM events_all
WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
  AND event_name IS NOT NULL AND event_refer IS NOT NULL
GROUP BY event_name, event_refer""")

EVENT_PERIOD_COMPARE_SQL = _with("""
, c AS (
  SELECT event_name, event_refer,
         count(*) FILTER (WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30') AS "current",
         count(*) FILTER (WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-03-02' AND DATE '2024-03-31') AS previous
  FROM events_all WHERE event_name IS NOT NULL AND event_refer IS NOT NULL
    AND CAST(created_at AS DATE) BETWEEN DATE '2024-03-02' AND DATE '2024-04-30'
  GROUP BY event_name, event_refer)
SELECT event_name, event_refer, "current", previous, "current" - previous AS change,
       CASE WHEN previous = 0 THEN NULL ELSE round(100.0 * ("current" - previous) / previous, 2) END AS pct
FROM c""")

_MAY_SESSIONS = f"""
, ss AS (
  SELECT *, CAST(last_login + {OFF} AS DATE) AS day FROM sessions_all
  WHERE email IN (SELECT email FROM subs WHERE current_active)
    AND {_local_between('last_login', '2024-05-01', '2024-05-31')}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-05-01', DATE '2024-06-01', INTERVAL 1 DAY) r(d))"""

DAILY_ACTIVE_USERS_SQL = _with(_MAY_SESSIONS + """
, per_day AS (
  SELECT d.day, count(DISTINCT s.email) AS users, coalesce(sum(s.session_duration), 0) AS total_seconds
  FROM days d LEFT JOIN ss s ON s.day = d.day GROUP BY d.day),
daily AS (
  SELECT day, users, total_seconds,
         CASE WHEN users = 0 THEN 0.0 ELSE CAST(total_seconds AS DOUBLE) / users END AS avg_seconds FROM per_day)
SELECT * FROM daily
UNION ALL SELECT NULL, sum(users), sum(total_seconds), sum(avg_seconds) FROM daily""")

ACTIVE_USERS_BY_TIER_SQL = _with(_MAY_SESSIONS + """
, tier AS (
  SELECT v.email, coalesce(p.plan_name = 'Free', false) AS is_free
  FROM subs v LEFT JOIN plans p ON p.plan_id = v.plan_id WHERE v.current_active),
daily AS (
  SELECT d.day, count(DISTINCT s.email) FILTER (WHERE t.is_free) AS free_users,
         count(DISTINCT s.email) FILTER (WHERE NOT t.is_free) AS other_users
  FROM days d LEFT JOIN ss s ON s.day = d.day LEFT JOIN tier t ON t.email = s.email GROUP BY d.day)
SELECT * FROM daily UNION ALL SELECT NULL, sum(free_users), sum(other_users) FROM daily""")

LAST_LOGIN_HISTOGRAM_SQL = _with(f"""
, daily AS (
  SELECT CAST(d AS DATE) AS day, count(s.id) AS versions
  FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) r(d)
  LEFT JOIN stamped s ON CAST(s.last_login_date + {OFF} AS DATE) = CAST(d AS DATE)
  GROUP BY 1)
SELECT * FROM daily UNION ALL SELECT NULL, sum(versions) FROM daily""")

_FREE_IDS = "(SELECT plan_id FROM plans WHERE plan_name IN ('Free', 'Free Trial Expired'))"

MONTHLY_SUBSCRIPTION_STATUS_SQL = _with(f"""
, ao AS (
  SELECT *, date_trunc('month', created + {OFF}) AS m FROM subs
  WHERE plan_status = 'Active' AND user_type = 'Owner' AND current_active)
SELECT CAST(r.m AS DATE) AS month,
       count(ao.id) FILTER (WHERE ao.plan_id IN {_FREE_IDS} AND ao.plan_id <> 13) AS free,
       count(ao.id) FILTER (WHERE ao.plan_id NOT IN {_FREE_IDS}) AS paid,
       count(ao.id) FILTER (WHERE ao.upgrade_status) AS upgraded,
       count(ao.id) FILTER (WHERE ao.downgrade_status) AS downgraded,
       count(ao.id) FILTER (WHERE ao.plan_id = 13) AS expired
FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m) LEFT JOIN ao ON ao.m = r.m
GROUP BY 1""")

_UPGRADED_JUNE = """
, details AS (
  SELECT v.id, v.email, v.name, v.plan_id, p.plan_name,
         row_number() OVER (ORDER BY lower(v.name) ASC NULLS LAST, v.id) AS rank
  FROM subs v LEFT JOIN plans p ON p.plan_id = v.plan_id
  WHERE v.plan_status = 'Active' AND v.user_type = 'Owner' AND v.current_active AND v.upgrade_status
    AND CAST(v.created AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'),
owner_prev AS (
  SELECT id, email, lag(plan_id) OVER (PARTITION BY email ORDER BY id) AS previous_plan_id,
         current_active, upgrade_status, downgrade_status
  FROM subs WHERE user_type = 'Owner'),
prev AS (
  SELECT o.id, o.email, o.previous_plan_id, p.plan_name AS previous_plan_name
  FROM owner_prev o LEFT JOIN plans p ON p.plan_id = o.previous_plan_id
  WHERE o.current_active AND (o.upgrade_status OR o.downgrade_status))"""

SUBSCRIPTION_DETAILS_SQL = _with(_UPGRADED_JUNE + " SELECT * FROM details")
PREVIOUS_PLAN_SQL = _with(_UPGRADED_JUNE + " SELECT * FROM prev")

CUSTOMER_EXPORT_SQL = _with(_UPGRADED_JUNE + """
, origin AS (
  SELECT name, email, referrer, ip, country, created FROM ext_leads
  QUALIFY row_number() OVER (PARTITION BY name, email ORDER BY lead_id) = 1),
sess AS (SELECT email, count(*) AS n, arg_max_null(last_login, id) AS last_login FROM sessions_all
         WHERE email IS NOT NULL GROUP BY email),
evs AS (SELECT email, count(*) AS n FROM events_all WHERE email IS NOT NULL GROUP BY email)
SELECT d.id, coalesce(d.name, 'NA') AS name, coalesce(d.email, 'NA') AS email, coalesce(d.plan_name, 'NA') AS plan_name,
       coalesce(p.previous_plan_name, 'NA') AS previous_plan_name, coalesce(o.referrer, 'NA') AS referrer,
       coalesce(o.ip, 'NA') AS ip, coalesce(o.country, 'NA') AS country,
       coalesce(strftime(o.created, '%d/%m/%y'), 'NA') AS signup, coalesce(s.n, 0) AS sessions,
       coalesce(e.n, 0) AS events, coalesce(strftime(s.last_login, '%d/%m/%y'), 'NA') AS last_login
FROM details d LEFT JOIN prev p ON p.id = d.id
LEFT JOIN origin o ON o.name = d.name AND o.email = d.email
LEFT JOIN sess s ON s.email = d.email LEFT JOIN evs e ON e.email = d.email""")

_EXPORT_PARTS = """
, urls AS (SELECT user_code, string_agg(url, ', ' ORDER BY position) AS urls FROM lead_hist GROUP BY user_code),
evlines AS (
  SELECT email, string_agg(coalesce(event_name, '') || ' from ' || coalesce(event_refer, ''), ', ' ORDER BY event_id)
           AS events, count(*) AS n
  FROM events_all WHERE email IS NOT NULL GROUP BY email)"""

LEAD_ACTIVITY_EXPORT_SQL = _with(_EXPORT_PARTS + f"""
, plan AS (
  SELECT v.email, p.plan_name FROM subs v LEFT JOIN plans p ON p.plan_id = v.plan_id
  WHERE v.plan_status = 'Active' AND v.user_type = 'Owner' AND v.current_active)
SELECT l.lead_id, l.name, l.email, l.country, l.timezone, coalesce(pl.plan_name, 'Free') AS plan,
       coalesce(u.urls, '') AS urls, coalesce(e.events, '') AS events,
       row_number() OVER (ORDER BY l.lead_id DESC) AS rank
FROM leads_all l LEFT JOIN urls u ON u.user_code = l.user_code LEFT JOIN evlines e ON e.email = l.email
LEFT JOIN plan pl ON pl.email = l.email
WHERE ends_with(l.site, '{CFG.saas_site}') AND NOT {_blank('l.email')} AND l.created >= TIMESTAMP '2024-12-01 00:00:00'""")

COMMUNITY_EXPORT_SQL = _with(_EXPORT_PARTS + f"""
, ends AS (
  SELECT user_code, arg_min_null(lastmodified, position) AS first_t, arg_max_null(lastmodified, position) AS last_t, count(*) AS pages
  FROM lead_hist GROUP BY user_code)
SELECT l.lead_id, l.name, l.email, coalesce(u.urls, '') AS urls, coalesce(e.events, '') AS events,
       {_ts('x.first_t')} - to_minutes(CAST({_offset_minutes('l.timezone')} AS BIGINT)) AS first_visit,
       {_ts('x.last_t')} - to_minutes(CAST({_offset_minutes('l.timezone')} AS BIGINT)) AS last_visit,
       coalesce(x.pages, 0) AS pages, coalesce(e.n, 0) AS n_events
FROM leads_all l LEFT JOIN urls u ON u.user_code = l.user_code LEFT JOIN evlines e ON e.email = l.email
LEFT JOIN ends x ON x.user_code = l.user_code
WHERE ends_with(l.site, '{CFG.community_site}') AND NOT {_blank('l.email')} AND l.created >= TIMESTAMP '2024-12-01 00:00:00'""")


PROSPECT_TIMELINE_SQL = _with(f"""
, visits AS (
  SELECT ip, site, row_number() OVER (PARTITION BY ip, site ORDER BY seq) AS position, url,
         {_ts('lastmodified')} AS t
  FROM kept_hits),
parsed AS (SELECT *, {_label('trim(url)')} AS label FROM visits WHERE t IS NOT NULL),
profile AS (
  SELECT ip, site,
         CASE WHEN contains(coalesce(timezone, ''), ':') THEN timezone ELSE 'N/A' END AS zone,
         CASE WHEN coalesce(city, '-') <> '-' AND coalesce(zipcode, '-') <> '-' AND coalesce(state, '-') <> '-'
                   AND coalesce(country, '-') <> '-' THEN city || ', ' || zipcode || ', ' || state || ', ' || country
              WHEN coalesce(city, '-') <> '-' AND coalesce(zipcode, '-') = '-' AND coalesce(state, '-') <> '-'
                   AND coalesce(country, '-') <> '-' THEN city || ', ' || state || ', ' || country
              ELSE 'N/A' END AS address
  FROM prospects_all),
days AS (
  SELECT ip, site, CAST(t AS DATE) AS day, list(label ORDER BY t DESC, position DESC) AS labels, count(*) AS n_day,
         sum(count(*)) OVER (PARTITION BY ip, site) AS n_total
  FROM parsed GROUP BY ip, site, CAST(t AS DATE))
SELECT d.ip, d.site, d.day, d.labels, d.n_day, d.n_total, p.zone, p.address
FROM days d LEFT JOIN profile p ON p.ip = d.ip AND p.site = d.site""")

# Streaming forms end equal to their batch twins on the same logs.
STREAM_EVENTS_SQL = BUILD_EVENTS_SQL
STREAM_VISITORS_SQL = _with("SELECT ip, site, first_seq, url, referrer, created FROM prospects_all")
STREAM_PAGE_VISITS_SQL = ("SELECT user_code, upload_seq, position, url, visited_at FROM (\n"
                          + NEW_PAGE_VISITS_SQL + "\n)")
STREAM_SUBSCRIPTIONS_SQL = _with(
    "SELECT id, email, plan_id, current_active, upgrade_status, downgrade_status FROM subs")
STREAM_SESSIONS_SQL = BUILD_SESSIONS_SQL
STREAM_DAILY_COUNTS_SQL = _with(f"""
, clean AS (
  SELECT *, max(received_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT DISTINCT seq, received_at FROM lead_submissions)),
on_time AS (SELECT seq FROM clean WHERE before IS NULL OR received_at >= before - INTERVAL 7 DAY)
SELECT CAST(created + {OFF} AS DATE) AS day, site, count(*) AS leads
FROM ext_leads WHERE lead_id IN (SELECT seq FROM on_time)
GROUP BY 1, 2""")

LEAD_SOURCES_SQL = _with(f"""
, ch AS (
  SELECT date_trunc('month', created + {OFF}) AS month, site,
         CASE WHEN referrer IN ('Twitter', 'Facebook') THEN referrer
              WHEN {_blank('referrer')} THEN '(direct)'
              ELSE lower(regexp_extract(referrer, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?([^/?:]*)', 1)) END AS channel
  FROM ext_leads WHERE year(created + {OFF}) = 2024)
SELECT CAST(month AS DATE) AS month, site, channel, count(*) AS leads FROM ch GROUP BY ALL""")

PLAN_TRANSITIONS_SQL = _with(f"""
, v AS (
  SELECT s.*, coalesce(p.plan_sequence, 0) AS rnk, p.plan_name AS name_now,
         lag(s.plan_id) OVER (PARTITION BY s.email ORDER BY s.id) AS from_plan_id
  FROM subs s LEFT JOIN plans p ON p.plan_id = s.plan_id),
w AS (
  SELECT v.*, lag(rnk) OVER (PARTITION BY email ORDER BY id) AS from_rank,
         lag(name_now) OVER (PARTITION BY email ORDER BY id) AS from_plan
  FROM v)
SELECT CAST(date_trunc('month', created + {OFF}) AS DATE) AS month, from_plan_id, from_plan,
       plan_id AS to_plan_id, name_now AS to_plan, CASE WHEN rnk > from_rank THEN 'up' ELSE 'down' END AS direction,
       count(*) AS moves
FROM w WHERE from_plan_id IS NOT NULL AND year(created + {OFF}) = 2024
GROUP BY ALL""")


SAAS_FUNNEL_SQL = _with(f"""
, people AS (
  SELECT l.lead_id, h.user_urls AS blob FROM ext_leads l LEFT JOIN latest h ON h.user_code = l.user_code
  WHERE l.site IN ('{CFG.saas_site}', '{CFG.saas_app_site}') AND {_local_between('l.created', '2024-01-01', '2024-03-31')}
    AND EXISTS (SELECT 1 FROM subs s WHERE s.email = l.email AND s.current_active AND s.plan_status = 'Active'
                AND s.user_type = 'Owner' AND {_local_between('s.signed_up_date', '2024-01-01', '2024-03-31')})),
n AS (
  SELECT (SELECT count(*) FROM ext_prospects
          WHERE site = '{CFG.saas_site}' AND {_local_between('created', '2024-01-01', '2024-03-31')}) AS p,
         count(*) AS l, count(*) FILTER (contains(blob, 'https://product.example.org/add-on')) AS a,
         count(*) FILTER (contains(blob, 'Clicked add-on checkout button')) AS c FROM people)
SELECT 1 AS step_no, 'prospects' AS step, p AS count, NULL AS pct FROM n
UNION ALL SELECT 2, 'leads', l, round(100.0 * l / nullif(p, 0), 2) FROM n
UNION ALL SELECT 3, 'addon', a, round(100.0 * a / nullif(l, 0), 2) FROM n
UNION ALL SELECT 4, 'checkout', c, round(100.0 * c / nullif(a, 0), 2) FROM n""")

SORTED_LEADS_SQL = _with(f"""
, runs AS (
  SELECT user_code, trim(url) AS u, lag(trim(url)) OVER w AS before, row_number() OVER w AS n
  FROM lead_hist WINDOW w AS (PARTITION BY user_code ORDER BY position)),
depths AS (SELECT user_code, count(*) FILTER (n = 1 OR u IS DISTINCT FROM before) AS depth FROM runs GROUP BY user_code),
rows AS (
  SELECT l.lead_id, lower(l.country) AS country, coalesce(d.depth, 0) AS depth, s.plan_id, lower(l.name) AS name,
         {_ipnum('l.ip')} AS num, l.created
  FROM ext_leads l LEFT JOIN depths d ON d.user_code = l.user_code
  LEFT JOIN subs s ON s.email = l.email AND s.current_active)
SELECT lead_id,
       row_number() OVER (ORDER BY country ASC NULLS LAST, depth DESC, lead_id) AS country_rank,
       row_number() OVER (ORDER BY plan_id DESC NULLS LAST, name ASC NULLS LAST, lead_id) AS plan_rank,
       row_number() OVER (ORDER BY num ASC NULLS LAST, created DESC NULLS LAST, lead_id) AS ip_rank
FROM rows""")

PROSPECT_NEIGHBOURS_SQL = _with("""
SELECT first_seq, coalesce(lead(first_seq) OVER (ORDER BY first_seq), min(first_seq) OVER ()) AS prev,
       coalesce(lag(first_seq) OVER (ORDER BY first_seq), max(first_seq) OVER ()) AS next
FROM prospects_all""")

SESSION_PATHS_SQL = _with("""
, views AS (
  SELECT v.*, lag(visited_at) OVER (PARTITION BY site, user_code ORDER BY visited_at, position) AS before
  FROM page_visits v
  WHERE visited_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM ext_leads l WHERE l.site = v.site AND l.user_code = v.user_code)),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR visited_at - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY site, user_code ORDER BY visited_at, position) AS session_no
  FROM views),
visits AS (
  SELECT site, user_code, session_no, min(visited_at) AS started_at, max(visited_at) AS ended_at,
         list(url ORDER BY visited_at, position) AS path, count(*) AS steps
  FROM numbered GROUP BY site, user_code, session_no)
SELECT *, count(*) OVER (PARTITION BY site, path) AS same_path FROM visits""")

STREAM_EVENT_COUNTS_SQL = _with("""
SELECT CAST(created_at AS DATE) AS day, event_name, event_refer, count(*) AS events FROM events_all
WHERE event_name IS NOT NULL AND event_refer IS NOT NULL GROUP BY ALL""")

PEOPLE_SQL = BASE_TABLES_SQL.strip() + f"""
, link_values AS (
  SELECT lead_id, 'c' || user_code AS v FROM leads_all WHERE NOT {_blank('user_code')}
  UNION ALL SELECT lead_id, 'e' || email FROM leads_all
  WHERE NOT {_blank('email')} AND email <> '{CFG.anonymous_email}'),
reach AS (
  SELECT lead_id, lead_id AS other FROM leads_all
  UNION
  SELECT r.lead_id, b.lead_id FROM reach r JOIN link_values a ON a.lead_id = r.other JOIN link_values b ON b.v = a.v),
person AS (SELECT lead_id, min(other) AS person_id, count(*) AS n_leads FROM reach GROUP BY lead_id)
"""

LINK_PEOPLE_SQL = "WITH RECURSIVE " + PEOPLE_SQL + "SELECT * FROM person"

CUSTOMER_JOURNEY_SQL = "WITH RECURSIVE " + PEOPLE_SQL + f""",
mail AS (
  SELECT DISTINCT p.person_id, l.email FROM person p JOIN leads_all l USING (lead_id)
  WHERE l.email <> '' AND l.email <> '{CFG.anonymous_email}')
SELECT p.person_id, count(*) AS leads,
       (SELECT min(v.created) FROM prospects_all v JOIN leads_all l ON l.ip = v.ip AND l.site = v.site
        JOIN person q ON q.lead_id = l.lead_id WHERE q.person_id = p.person_id) AS first_visit,
       min(a.created) AS first_lead,
       (SELECT min(s.created) FROM subs s JOIN mail m ON m.email = s.email WHERE m.person_id = p.person_id) AS first_plan,
       (SELECT min(s.created) FROM subs s JOIN mail m ON m.email = s.email
        WHERE m.person_id = p.person_id AND (s.plan_id IS NULL OR s.plan_id NOT IN
          (SELECT plan_id FROM plans WHERE plan_name IN ('Free', 'Free Trial Expired')))) AS first_paid,
       (SELECT min(s.last_login) FROM sessions_all s JOIN mail m ON m.email = s.email
        WHERE m.person_id = p.person_id) AS first_login,
       (SELECT min(y.payment_on) FROM payments_all y JOIN mail m ON m.email = y.buyer_email
        WHERE m.person_id = p.person_id) AS first_payment
FROM person p JOIN leads_all a USING (lead_id) GROUP BY p.person_id"""

RETENTION_COHORTS_SQL = _with(f"""
, starts AS (SELECT email, CAST(date_trunc('month', min(created) + {OFF}) AS DATE) AS cohort FROM subs GROUP BY email),
grid AS (
  SELECT cohort, unnest(range(0, 13 - month(cohort))) AS month_no, count(*) AS users
  FROM starts WHERE year(cohort) = 2024 GROUP BY cohort),
seen AS (
  SELECT s.cohort, date_diff('month', s.cohort, date_trunc('month', l.last_login + {OFF})) AS month_no,
         count(DISTINCT s.email) AS active
  FROM starts s JOIN sessions_all l ON l.email = s.email GROUP BY ALL)
SELECT g.cohort, CAST(g.month_no AS INTEGER) AS month_no, g.users, coalesce(s.active, 0) AS active,
       coalesce(s.active, 0) / g.users AS share
FROM grid g LEFT JOIN seen s ON s.cohort = g.cohort AND s.month_no = g.month_no""")

ADDON_REVENUE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (seq) * FROM addon_charges WHERE amount_minor IS NOT NULL)
SELECT CAST(date_trunc('month', c.received_at + {OFF}) AS DATE) AS month, nullif(trim(p.addon_type), '') AS addon_type,
       nullif(upper(trim(c.currency)), '') AS currency, count(DISTINCT c.payment_seq) AS payments,
       coalesce(sum(amount_minor) FILTER (amount_minor > 0), 0) AS charged_minor,
       coalesce(-sum(amount_minor) FILTER (amount_minor < 0), 0) AS refunded_minor, sum(amount_minor) AS net_minor
FROM c LEFT JOIN addon_purchases p ON p.seq = c.payment_seq GROUP BY ALL"""


FEATURE_USAGE_BY_PLAN_SQL = _with("""
, used AS (
  SELECT e.event_name, e.email, s.plan_id FROM events_all e ASOF LEFT JOIN subs s ON e.email = s.email AND e.event_id > s.id
  WHERE e.event_name IS NOT NULL),
on_plan AS (SELECT plan_id, count(DISTINCT email) AS plan_users FROM used GROUP BY plan_id),
names AS (SELECT plan_id, arg_min(plan_name, id) AS plan_name FROM plans GROUP BY plan_id)
SELECT u.event_name, u.plan_id, any_value(n.plan_name) AS plan_name, count(*) AS events, count(DISTINCT u.email) AS users,
       any_value(p.plan_users) AS plan_users, count(DISTINCT u.email) / nullif(any_value(p.plan_users), 0) AS share
FROM used u JOIN on_plan p ON p.plan_id IS NOT DISTINCT FROM u.plan_id LEFT JOIN names n ON n.plan_id = u.plan_id
GROUP BY u.event_name, u.plan_id""")


ENTRY_PAGES_SQL = _with("""
, once AS (SELECT DISTINCT ON (seq) * FROM hits_ok),
timed AS (SELECT *, lag(received_at) OVER (PARTITION BY ip, site ORDER BY received_at, seq) AS before FROM once),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR received_at > before + INTERVAL 30 MINUTE)
            OVER (PARTITION BY ip, site ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM timed),
visits AS (
  SELECT ip, site, visit, min(received_at) AS opened, max(received_at) AS closed, count(*) AS hits,
         arg_min({'page': regexp_replace(regexp_replace(url, '^https?://', ''), '[?#].*$', '', 's')}, (received_at, seq)).page AS entry_page
  FROM numbered GROUP BY ip, site, visit),
won AS (
  SELECT v.ip, v.site, v.visit, count(*) AS leads
  FROM visits v JOIN leads_all l ON l.ip = v.ip AND l.site = v.site AND l.created BETWEEN v.opened AND v.closed + INTERVAL 30 MINUTE
  GROUP BY ALL)
SELECT v.site, v.entry_page, count(*) AS visits, count(*) FILTER (v.hits = 1) AS bounces, sum(v.hits) AS hits,
       coalesce(sum(w.leads), 0) AS leads
FROM visits v LEFT JOIN won w USING (ip, site, visit) GROUP BY v.site, v.entry_page""")


REVENUE_BY_SOURCE_SQL = "WITH RECURSIVE " + PEOPLE_SQL + f""",
known AS (SELECT p.person_id, l.* FROM person p JOIN leads_all l USING (lead_id)),
visited AS (
  SELECT k.person_id, arg_min({{'r': v.referrer}}, v.first_seq).r AS referrer
  FROM known k JOIN prospects_all v ON v.ip = k.ip AND v.site = k.site GROUP BY ALL),
came AS (
  SELECT k.person_id, CASE WHEN any_value(v.person_id) IS NULL THEN arg_min({{'r': k.referrer}}, k.lead_id).r ELSE any_value(v.referrer) END AS r
  FROM known k LEFT JOIN visited v USING (person_id) GROUP BY k.person_id),
buyers AS (
  SELECT DISTINCT k.email, k.person_id,
         CASE WHEN {_blank('r')} THEN 'direct' WHEN r IN ('Twitter', 'Facebook') THEN r
              ELSE lower(split_part(split_part(split_part(regexp_replace(r, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '/', 1), '?', 1), ':', 1)) END AS source
  FROM known k JOIN came USING (person_id) WHERE NOT {_blank('k.email')} AND k.email <> '{CFG.anonymous_email}'),
c AS (SELECT DISTINCT ON (seq) * FROM addon_charges WHERE amount_minor IS NOT NULL)
SELECT b.source, nullif(upper(trim(c.currency)), '') AS currency, count(DISTINCT b.person_id) AS buyers,
       count(DISTINCT c.payment_seq) AS payments, sum(c.amount_minor) AS net_minor
FROM c LEFT JOIN addon_purchases p ON p.seq = c.payment_seq LEFT JOIN buyers b ON b.email = lower(trim(p.buyeremail)) GROUP BY ALL"""


def oracle_statements() -> dict[str, str]:
    """Report name -> DuckDB statement, for every report with a reference statement."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and name.isupper() and name not in ("BASE_TABLES_SQL", "LEAD_COLUMNS_SQL", "PEOPLE_SQL")}
