"""People behind the leads, and how they become and stay customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.text import blank, url_host
from leadlytics.functions.time import local_month
from leadlytics.operators.components import connected_components
from leadlytics.operators.subscriptions import free_ids
from leadlytics.sources.sinks import stored


def _personal_email(cfg: Config):
    return ~blank(F.col("email")) & (F.col("email") != cfg.anonymous_email)


def link_people(leads: DataFrame, cfg: Config) -> DataFrame:
    """One row per lead with the person it belongs to, named by the person's smallest lead id.

    Leads sharing a browser code or an email are one person, through any number
    of such links; blank values and the placeholder email link nothing. Each
    lead is tied to the first lead with the same value, never to all others,
    so a value that very many leads share adds one link per lead.
    """
    keys = stored(leads.select("lead_id", "user_code", "email"), "people")
    values = (keys.where(~blank(F.col("user_code"))).select("lead_id", F.lit("code").alias("kind"), F.col("user_code").alias("value"))
              .unionByName(keys.where(_personal_email(cfg))
                           .select("lead_id", F.lit("email").alias("kind"), F.col("email").alias("value"))))
    first = values.groupBy("kind", "value").agg(F.min("lead_id").alias("first"))
    links = values.join(first, ["kind", "value"]).select(F.col("lead_id").alias("a"), F.col("first").alias("b"))
    people = connected_components(links)
    named = keys.join(people, F.col("lead_id") == F.col("node"), "left").select(
        "lead_id", F.coalesce("component", "lead_id").alias("person_id"))
    sizes = named.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_leads"))
    return named.join(sizes, "person_id").select("lead_id", "person_id", "n_leads")


def customer_journey(leads: DataFrame, people: DataFrame, prospects: DataFrame, subscriptions: DataFrame,
                     plans: DataFrame, sessions: DataFrame, payments: DataFrame, cfg: Config) -> DataFrame:
    """First visit, lead, plan, paid plan, login and payment of every person (stored times, NULL if never).

    Milestones are reduced to one row per address pair or email before they
    meet the people, so busy visitors and users never multiply rows.
    """
    known = leads.select("lead_id", "ip", "site", "email", "created").join(people.select("lead_id", "person_id"), "lead_id")
    base = known.groupBy("person_id").agg(F.count(F.lit(1)).alias("leads"), F.min("created").alias("first_lead"))

    pairs = known.select("person_id", "ip", "site").distinct()
    visits = (pairs.join(prospects.select("ip", "site", "created"), ["ip", "site"])
              .groupBy("person_id").agg(F.min("created").alias("first_visit")))

    never = F.lit(None).cast("timestamp_ntz")
    versions = subscriptions.join(free_ids(plans, cfg), F.col("plan_id") == F.col("_free_id"), "left").select(
        "email", F.col("created").alias("first_plan"), F.when(F.col("_free_id").isNull(), F.col("created")).alias("first_paid"),
        never.alias("first_login"), never.alias("first_payment"))
    logins = sessions.select("email", F.col("last_login").alias("first_login"))
    paid = payments.select(F.col("buyer_email").alias("email"), F.col("payment_on").alias("first_payment"))
    steps = ("first_plan", "first_paid", "first_login", "first_payment")
    feed = versions.unionByName(logins, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    by_email = feed.groupBy("email").agg(*[F.min(c).alias(c) for c in steps])
    emails = known.where(_personal_email(cfg)).select("person_id", "email").distinct()
    milestones = emails.join(by_email, "email").groupBy("person_id").agg(*[F.min(c).alias(c) for c in steps])

    return (base.join(visits, "person_id", "left").join(milestones, "person_id", "left")
            .select("person_id", "leads", "first_visit", "first_lead", *steps))


def retention_cohorts(subscriptions: DataFrame, sessions: DataFrame, first_month: str, last_month: str,
                      cfg: Config) -> DataFrame:
    """Customers by the month of their first plan, and how many log in each month after it.

    Every month up to the last is present for each cohort, also without logins.
    """
    off = cfg.report_offset_minutes
    first, last = (F.lit(f"{m}-01").cast("date") for m in (first_month, last_month))
    customers = (subscriptions.groupBy("email").agg(F.min("created").alias("_start"))
                 .select("email", local_month(F.col("_start"), off).alias("cohort"))
                 .where(F.col("cohort").between(first, last)))
    months = (sessions.where(F.col("email").isNotNull())
              .select("email", local_month(F.col("last_login"), off).alias("month")).distinct())
    month_no = F.months_between("month", "cohort").cast("int")
    active = (customers.join(months, "email").where(F.col("month").between(F.col("cohort"), last))
              .groupBy("cohort", month_no.alias("month_no")).agg(F.count(F.lit(1)).alias("_active")))
    grid = (customers.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("month_no", F.explode(F.sequence(F.lit(0), F.months_between(last, F.col("cohort")).cast("int")))))
    out = grid.join(active, ["cohort", "month_no"], "left").withColumn("active", F.coalesce("_active", F.lit(0)).cast("long"))
    return out.select("cohort", "month_no", "users", "active", (F.col("active") / F.col("users")).alias("share"))


def addon_revenue(charges: DataFrame, purchases: DataFrame, cfg: Config) -> DataFrame:
    """Money charged and refunded per report-clock month, add-on and currency, in hundredths of the unit.

    A charge without a known payment or currency counts under NULL; currencies are never converted.
    """
    def text(column):
        return F.when(~blank(column), F.trim(column))

    rows = charges.where(F.col("amount_minor").isNotNull()).dropDuplicates(["seq"])
    kinds = purchases.select(F.col("seq").alias("_payment"), text(F.col("addon_type")).alias("addon_type"))
    amount = F.col("amount_minor")
    return (rows.join(kinds, F.col("payment_seq") == F.col("_payment"), "left")
            .groupBy(local_month(F.col("received_at"), cfg.report_offset_minutes).alias("month"), "addon_type",
                     F.upper(text(F.col("currency"))).alias("currency"))
            .agg(F.count_distinct("payment_seq").alias("payments"),
                 F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).alias("charged_minor"),
                 F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).alias("refunded_minor"),
                 F.sum("amount_minor").alias("net_minor")))


def revenue_by_source(charges: DataFrame, purchases: DataFrame, leads: DataFrame, people: DataFrame, prospects: DataFrame,
                      cfg: Config) -> DataFrame:
    """Add-on money per currency and source, where a source is what brought the buyer's person to any site first.

    Who was never seen visiting counts under the referrer of its first lead,
    and charges that belong to no known person under NULL.
    """
    known = leads.select("lead_id", "ip", "site", "email", "referrer").join(people.select("lead_id", "person_id"), "lead_id")
    visited = (known.select("person_id", "ip", "site").distinct()
               .join(prospects.select("ip", "site", "first_seq", "referrer"), ["ip", "site"])
               .groupBy("person_id").agg(F.min(F.struct("first_seq", "referrer")).alias("_visit")))
    came = known.groupBy("person_id").agg(F.min(F.struct("lead_id", "referrer")).alias("_lead")).join(visited, "person_id", "left")
    referrer = F.when(F.col("_visit").isNotNull(), F.col("_visit.referrer")).otherwise(F.col("_lead.referrer"))
    source = (F.when(blank(referrer), F.lit("direct")).when(referrer.isin("Twitter", "Facebook"), referrer).otherwise(url_host(referrer)))
    buyers = (known.where(_personal_email(cfg)).select("person_id", "email").distinct()
              .join(came.select("person_id", source.alias("source")), "person_id"))
    sales = purchases.select(F.col("seq").alias("_payment"), F.lower(F.trim("buyeremail")).alias("email"))
    currency = F.when(~blank(F.col("currency")), F.upper(F.trim("currency")))
    return (charges.where(F.col("amount_minor").isNotNull()).dropDuplicates(["seq"])
            .join(sales, F.col("payment_seq") == F.col("_payment"), "left").join(buyers, "email", "left")
            .groupBy("source", currency.alias("currency"))
            .agg(F.count_distinct("person_id").alias("buyers"), F.count_distinct("payment_seq").alias("payments"),
                 F.sum("amount_minor").alias("net_minor")))
