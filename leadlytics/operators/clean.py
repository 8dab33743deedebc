"""Cleaning and enrichment applied to whole logs.

Every function is lazy and declarative: filters and projections are left for
Catalyst to push into the scans, and joins against reference tables are plain
equi-joins so the planner can broadcast them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlytics.config import Config
from leadlytics.functions.ip import in_ranges, named_expr

GEO_COLUMNS = ("country_code", "country", "state", "city", "zipcode", "latitude", "longitude", "timezone")


def dedupe_seq(log: DataFrame) -> DataFrame:
    """Drop exact re-deliveries: rows sharing a ``seq`` are copies of one beacon.

    Copies agree on every column, so the arrival time joins the key: the
    result is the same, and period filters on ``received_at`` can then be
    pushed below the deduplication into the Parquet scan.
    """
    return log.dropDuplicates(["seq", "received_at"])


def gate_private(log: DataFrame, cfg: Config, ip_col: str = "remote_ip") -> DataFrame:
    """Drop beacons sent from private or loopback addresses."""
    return log.filter(named_expr(log.sparkSession, "public", ip_col, cfg.private_ranges))


def private_flag(ip: Column, cfg: Config) -> Column:
    """True inside the private ranges, false outside, NULL for malformed text."""
    return in_ranges(ip, cfg.private_ranges)


def clean_log(log: DataFrame, cfg: Config, gated: bool = True, redelivered: bool = True) -> DataFrame:
    """One row per ``seq`` of a landed log, private traffic dropped when gated."""
    out = gate_private(log, cfg) if gated else log
    return dedupe_seq(out) if redelivered else out


def bot_list(bots: DataFrame) -> DataFrame:
    """Distinct trimmed deny-listed addresses (a listed IP may repeat)."""
    return bots.select(F.trim("ip").alias("ip")).where(F.col("ip").isNotNull()).distinct()


def drop_bots(hits: DataFrame, bots: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Drop rows whose address is on the deny list; a NULL address is kept."""
    listed = bot_list(bots).withColumnRenamed("ip", "_bot_ip")
    return hits.join(listed, F.col(ip_col) == F.col("_bot_ip"), "left_anti")


def exclude_internal(df: DataFrame, internal_ips: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Rows whose address is known and is not one of the company's own.

    Real set exclusion by anti join; a NULL address drops out, as with NOT IN.
    """
    own = internal_ips.select(F.trim("ip").alias("_own_ip")).distinct()
    return (df.where(F.col(ip_col).isNotNull())
            .join(own, F.col(ip_col) == F.col("_own_ip"), "left_anti"))


def ranges_by_prefix(ip_ranges: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """The ranges that reach into each /16 network, narrowest first, then by lowest start and id.

    Ranges may have any width, overlap and lie within each other.
    """
    lo, hi = F.col("ip_from_num"), F.col("ip_to_num")
    one = F.struct((hi - lo).alias("width"), lo.alias("lo"), "range_id", hi.alias("hi"), *[c for c in columns if c != "range_id"])
    cut = ip_ranges.where(lo <= hi).select(F.explode(F.sequence(F.shiftright(lo, 16), F.shiftright(hi, 16))).alias("_g_prefix"), one.alias("_g_range"))
    return cut.groupBy("_g_prefix").agg(F.sort_array(F.collect_list("_g_range")).alias("_g_ranges"))


def matching_ranges(df: DataFrame, ip_col: str, ip_ranges: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Add the list ``_g_found`` of all ranges that hold an address, narrowest first; NULL if its network has none.

    Ranges are cut at the borders of /16 networks, so the join is an equality on
    the prefix, whatever the size of the range table, and never repeats a row.
    """
    keyed = df.withColumn("_g_num", named_expr(df.sparkSession, "num", ip_col))
    joined = keyed.join(ranges_by_prefix(ip_ranges, columns), F.shiftright(F.col("_g_num"), 16) == F.col("_g_prefix"), "left")
    return joined.withColumn("_g_found", F.filter("_g_ranges", lambda r: F.col("_g_num").between(r["lo"], r["hi"])))


def locate(addresses: DataFrame, ip_col: str, ip_ranges: DataFrame) -> DataFrame:
    """The narrowest range that holds each address, and how many do."""
    found = matching_ranges(addresses, ip_col, ip_ranges)
    return found.select(*addresses.columns, F.get("_g_found", F.lit(0))["range_id"].alias("range_id"),
                        F.coalesce(F.array_size("_g_found"), F.lit(0)).cast("long").alias("n_ranges"))


def attach_geo(df: DataFrame, ip_col: str, ip_ranges: DataFrame,
               columns: tuple[str, ...] = GEO_COLUMNS, keep_range: bool = False) -> DataFrame:
    """Add the columns of the narrowest geolocation range that holds an address; NULLs if none does."""
    added = (("range_id",) if keep_range else ()) + tuple(columns)
    found = matching_ranges(df, ip_col, ip_ranges, added)
    return found.select(*[F.col(c) for c in df.columns if c not in added],
                        *[F.get("_g_found", F.lit(0))[c].alias(c) for c in added])
