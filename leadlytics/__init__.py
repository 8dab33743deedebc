"""Lead and product analytics on Apache Spark.

The package turns the landed beacon logs of a lead-tracking service (page hits,
form posts, browsing-history uploads, product events, add-on payments, plan
changes, logins and logouts) into visitor, lead, page-visit, session and
plan-history tables, and computes reports over them: funnels, navigation paths,
calendar cohorts, A/B signup counts, daily active users, subscription movement,
audience segments, lists and exports.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per report.
"""

from leadlytics.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
