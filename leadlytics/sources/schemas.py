"""Explicit schemas of the eight landed beacon logs and four reference tables.

Logs are never read with schema inference: a changed upstream type fails the
read instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ARRIVAL = (("seq", LongType()), ("received_at", TimestampNTZType()), ("remote_ip", StringType()))

HIT_BEACONS = _s(*_ARRIVAL, ("clientip", StringType()), ("domain", StringType()),
                 ("url_visit", StringType()), ("lastmodified", StringType()), ("refer_url", StringType()))

LEAD_SUBMISSIONS = _s(*_ARRIVAL, ("usr_code", StringType()), ("domain", StringType()), ("refer", StringType()),
                      ("name", StringType()), ("email", StringType()), ("phone", StringType()),
                      ("want_to_start", StringType()), ("typeapps", StringType()), ("about", StringType()),
                      ("loc", StringType()), ("page_name", StringType()), ("ostype", StringType()),
                      ("loginuser", StringType()))

HISTORY_UPLOADS = _s(*_ARRIVAL, ("usr_code", StringType()), ("usr_pages", StringType()))

PRODUCT_EVENTS = _s(*_ARRIVAL, ("email_id", StringType()), ("event_name", StringType()),
                    ("event_refer", StringType()))

ADDON_PURCHASES = _s(*_ARRIVAL, ("addon_type", StringType()), ("payment_on", StringType()),
                     ("buyername", StringType()), ("buyeremail", StringType()))

ADDON_CHARGES = _s(("seq", LongType()), ("received_at", TimestampNTZType()), ("payment_seq", LongType()),
                   ("amount_minor", LongType()), ("currency", StringType()))

PLAN_CHANGES = _s(("seq", LongType()), ("received_at", TimestampNTZType()), ("email", StringType()),
                  ("name", StringType()), ("plan_id", IntegerType()), ("plan_status", StringType()),
                  ("user_type", StringType()), ("signed_up_date", StringType()),
                  ("last_login_date", StringType()))

LOGIN_BEACONS = _s(*_ARRIVAL, ("email_id", StringType()), ("user_id", LongType()), ("last_login", StringType()))

LOGOUT_BEACONS = _s(*_ARRIVAL, ("email_id", StringType()), ("user_id", LongType()),
                    ("last_logout_date", StringType()))

PLANS = _s(("id", IntegerType()), ("plan_id", IntegerType()), ("plan_name", StringType()),
           ("plan_sequence", IntegerType()))

BOT_IPS = _s(("ip", StringType()), ("added_at", TimestampNTZType()), ("reason", StringType()))

IP_RANGES = _s(("range_id", LongType()), ("ip_from", StringType()), ("ip_to", StringType()),
               ("ip_from_num", LongType()), ("ip_to_num", LongType()), ("country_code", StringType()),
               ("country", StringType()), ("state", StringType()), ("city", StringType()),
               ("zipcode", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
               ("timezone", StringType()), ("hostname", StringType()), ("org", StringType()))

INTERNAL_IPS = _s(("ip", StringType()), ("label", StringType()))

LOG_SCHEMAS: dict[str, StructType] = {
    "hit_beacons": HIT_BEACONS,
    "lead_submissions": LEAD_SUBMISSIONS,
    "history_uploads": HISTORY_UPLOADS,
    "product_events": PRODUCT_EVENTS,
    "addon_purchases": ADDON_PURCHASES,
    "plan_changes": PLAN_CHANGES,
    "login_beacons": LOGIN_BEACONS,
    "logout_beacons": LOGOUT_BEACONS,
}

REFERENCE_SCHEMAS: dict[str, StructType] = {
    "plans": PLANS,
    "bot_ips": BOT_IPS,
    "ip_ranges": IP_RANGES,
    "internal_ips": INTERNAL_IPS,
}

# Money moved for add-on payments: a ledger of the payment provider, not a beacon log.
LEDGER_SCHEMAS: dict[str, StructType] = {"addon_charges": ADDON_CHARGES}

# Logs whose rows are gated on the sender's address; payments and plan
# changes come from the product's servers and are not.
GATED_LOGS = ("hit_beacons", "lead_submissions", "history_uploads", "product_events",
              "login_beacons", "logout_beacons")

# Logs that may carry exact re-deliveries (rows sharing a seq are copies).
REDELIVERED_LOGS = ("hit_beacons", "lead_submissions", "product_events")

# Browsing-history blob: {"urls": [{"url": ..., "lastmodified": ...}, ...]}.
HISTORY_ENTRY = StructType([StructField("url", StringType(), True),
                            StructField("lastmodified", StringType(), True)])
HISTORY_BLOB = StructType([StructField("urls", ArrayType(HISTORY_ENTRY, True), True)])

# Prospect visit list element.
PROSPECT_VISIT = StructType([StructField("url", StringType(), True),
                             StructField("visitdate", StringType(), True)])


