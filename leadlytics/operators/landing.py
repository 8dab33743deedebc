"""Landing checks: per-log counts, row validation and quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.text import blank
from leadlytics.operators.clean import private_flag
from leadlytics.sources.schemas import GATED_LOGS, HISTORY_BLOB


def log_problem(name: str) -> Column:
    """Reason a landed row cannot be read, NULL for a readable row.

    Only rows without their arrival fields, and history uploads whose text is
    no valid JSON, are refused. Rows with empty fields are kept: each table
    builder decides for itself what it needs.
    """
    reason = (F.when(F.col("seq").isNull(), F.lit("missing seq"))
              .when(F.col("received_at").isNull(), F.lit("missing received_at")))
    if name == "history_uploads":
        unreadable = F.from_json(F.col("usr_pages"), HISTORY_BLOB)["urls"].isNull()
        nothing = blank(F.col("usr_pages")) | (F.lower(F.trim("usr_pages")) == "null")
        reason = reason.when(unreadable & ~nothing, F.lit("history blob does not parse"))
    return reason


def quarantine(name: str, log: DataFrame) -> DataFrame:
    """Rows of a log failing validation, with the log name and the reason."""
    return (log.withColumn("reason", log_problem(name)).where(F.col("reason").isNotNull())
            .select(F.lit(name).alias("log"), "seq", "reason", F.to_json(F.struct(*log.columns)).alias("row")))


def log_counts(name: str, log: DataFrame, cfg: Config) -> DataFrame:
    """rows, redelivered (rows minus distinct seq), private and accepted distinct seqs."""
    gated = name in GATED_LOGS
    private = private_flag(F.col("remote_ip"), cfg) if gated else F.lit(False)
    agg = log.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("_seqs"),
                  F.count_distinct(F.when(F.coalesce(private, F.lit(False)), F.col("seq"))).alias("private"))
    return agg.select(F.lit(name).alias("log"), "rows", (F.col("rows") - F.col("_seqs")).alias("redelivered"),
                      "private", (F.col("_seqs") - F.col("private")).alias("accepted"))


def land_counts(logs: Mapping[str, DataFrame], cfg: Config) -> DataFrame:
    """One counts row per landed log."""
    parts = [log_counts(n, df, cfg) for n, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def private_traffic(logs: Mapping[str, DataFrame], cfg: Config) -> DataFrame:
    """Per gated log: distinct seqs kept (valid public address) and dropped (private)."""
    parts = []
    for name, log in logs.items():
        flag = private_flag(F.col("remote_ip"), cfg)
        parts.append(log.agg(
            F.count_distinct(F.when(flag == F.lit(False), F.col("seq"))).alias("kept"),
            F.count_distinct(F.when(flag, F.col("seq"))).alias("dropped")).select(
            F.lit(name).alias("log"), "kept", "dropped"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
