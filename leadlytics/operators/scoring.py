"""Lead scores: how likely a new lead is to become a paying customer.

The model is a table of shares: leads are grouped by site and by what is known
about them when they arrive, and a lead's score is the share of earlier leads
of its group that became customers. Small groups lean on their site's share
and small sites on the overall one. Counts are exact, so equal input gives
equal scores, and the table itself shows why a lead scores as it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.text import blank
from leadlytics.operators import ingest
from leadlytics.operators.subscriptions import free_ids

TRAITS = ("has_email", "came_before", "used_product", "had_plan", "visited", "has_history")
#: A group's share counts as much as its own leads, its parent's share as much as this many leads.
PRIOR_LEADS = 20


def lead_traits(leads: DataFrame, prospects: DataFrame, uploads: DataFrame, events: DataFrame, subscriptions: DataFrame,
                cfg: Config) -> DataFrame:
    """Leads with what was known on their arrival: each trait asks whether something has a lower log position.

    Only the first position per email, address or browser code matters, so
    every log is reduced to one row per key before it meets the leads.
    """
    def first(df: DataFrame, seq: str, name: str) -> DataFrame:
        return df.where(~blank(F.col("email"))).select("email", F.col(seq).alias(name))

    parts = first(leads, "lead_id", "_lead").unionByName(first(events, "event_id", "_event"), allowMissingColumns=True)
    parts = parts.unionByName(first(subscriptions, "id", "_plan"), allowMissingColumns=True)
    by_email = parts.groupBy("email").agg(*[F.min(c).alias(c) for c in ("_lead", "_event", "_plan")])
    histories = ingest.clean_uploads(uploads, cfg).groupBy("user_code").agg(F.min("seq").alias("_upload"))
    rows = (leads.select("lead_id", "site", "ip", "email", "user_code", "created")
            .join(by_email, "email", "left").join(histories, "user_code", "left")
            .join(prospects.select("ip", "site", "first_seq"), ["ip", "site"], "left"))
    personal = ~blank(F.col("email")) & (F.col("email") != cfg.anonymous_email)

    def earlier(name: str):
        return F.coalesce(F.col(name) < F.col("lead_id"), F.lit(False))

    return rows.select(
        "lead_id", F.coalesce("site", F.lit("")).alias("site"), "email", "created", personal.alias("has_email"),
        (personal & earlier("_lead")).alias("came_before"), (personal & earlier("_event")).alias("used_product"),
        (personal & earlier("_plan")).alias("had_plan"), earlier("first_seq").alias("visited"), earlier("_upload").alias("has_history"))


def with_outcome(leads: DataFrame, subscriptions: DataFrame, plans: DataFrame, cfg: Config) -> DataFrame:
    """Leads with ``converted``: did the email start a paid plan after the lead."""
    paid = (subscriptions.join(free_ids(plans, cfg), F.col("plan_id") == F.col("_free_id"), "left_anti")
            .groupBy(F.col("email").alias("_paid_email")).agg(F.max("id").alias("_paid")))
    return (leads.join(paid, F.col("email") == F.col("_paid_email"), "left")
            .withColumn("converted", F.coalesce(F.col("_paid") > F.col("lead_id"), F.lit(False))).drop("_paid_email", "_paid"))


def train(known: DataFrame) -> DataFrame:
    """Model table over leads with traits and outcome: one row per group, per site and for all leads.

    ``level`` names which of these a row is; the columns that it does not split by are NULL.
    """
    counts = (F.count(F.lit(1)).alias("leads"), F.count_if("converted").alias("customers"))
    groups = known.groupBy("site", *TRAITS).agg(*counts)
    totals = groups.groupBy("site").agg(F.sum("leads").alias("_n"), F.sum("customers").alias("_c"))
    every = known.agg(*counts).first()
    overall = every["customers"] / every["leads"] if every["leads"] else 0.0

    def share(customers, leads, parent):
        return (customers + PRIOR_LEADS * parent) / (leads + PRIOR_LEADS)

    sites = totals.withColumn("_site_score", share(F.col("_c"), F.col("_n"), F.lit(overall)))
    cells = groups.join(sites, "site").select(
        F.lit("group").alias("level"), "site", *TRAITS, "leads", "customers",
        share(F.col("customers"), F.col("leads"), F.col("_site_score")).alias("score"))
    site_rows = sites.select(F.lit("site").alias("level"), "site", F.col("_n").alias("leads"), F.col("_c").alias("customers"),
                             F.col("_site_score").alias("score"))
    top = known.sparkSession.createDataFrame([("all", every["leads"], every["customers"], float(overall))],
                                             "level string, leads long, customers long, score double")
    return cells.unionByName(site_rows, allowMissingColumns=True).unionByName(top, allowMissingColumns=True)


def score(leads: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to leads with traits; unknown groups take their site's share, unknown sites the overall one."""
    overall = model.where("level = 'all'").first()["score"]
    cells = model.where("level = 'group'").select("site", *TRAITS, F.col("score").alias("_cell"))
    sites = model.where("level = 'site'").select("site", F.col("score").alias("_site"))
    return (leads.join(cells, ["site", *TRAITS], "left").join(sites, "site", "left")
            .withColumn("score", F.coalesce("_cell", "_site", F.lit(overall))).drop("_cell", "_site"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Chance that a converting lead outranks another one, ties counting half (NULL without both kinds).

    Scores come from the model table, so there are at most as many different ones as it has rows.
    """
    by_score = scored.groupBy("score").agg(F.count_if("converted").alias("_won"), F.count_if(~F.col("converted")).alias("_lost"))
    below = F.coalesce(F.sum("_lost").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = by_score.withColumn("_beaten", F.col("_won") * (below + F.col("_lost") / 2))
    return ranked.agg(F.sum("_won").alias("customers"), F.sum("_lost").alias("others"),
                      F.try_divide(F.sum("_beaten"), F.sum("_won") * F.sum("_lost")).alias("quality"))
