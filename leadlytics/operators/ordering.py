"""Distributed ordering helpers.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. These helpers give the same answers (a 1-based rank over a total order,
the next and previous key, a running maximum, positions within groups) by
splitting rows into ordered buckets, working inside each bucket, and bringing
together only one row per bucket.

Every row must land in the same bucket in every branch of the plan that uses
it. A sampled range partitioning does not guarantee that (each exchange
samples again), so buckets are either a pure function of a numeric key
(equal-width ranges between a minimum and maximum read once) or, for
composite orders, assigned once and materialised with ``checkpoint``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def numeric_buckets(df: DataFrame, key: str, n: int) -> Column:
    """Deterministic ordered bucket (0..n-1) of a numeric key: equal-width ranges.

    The key's minimum and maximum are read once (a one-row aggregate), so the
    bucket is a fixed function of the value in every branch that uses it.
    """
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None or hi == lo or n <= 1:
        return F.lit(0)
    width = (float(hi) - float(lo)) / n
    raw = F.floor((F.col(key).cast("double") - F.lit(float(lo))) / F.lit(width)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                total: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add a 1-based position over a total order (ties must already be broken).

    Rows are range-partitioned on the order, numbered inside each bucket, and
    shifted by the size of all earlier buckets. Optionally adds the row count
    of the whole input as ``total``.
    """
    n = _bucket_count(df, buckets)
    from leadlytics.session import work_root

    work_root(df.sparkSession)
    # Sampled range bounds differ between exchanges, so the assignment is
    # written once to the checkpoint folder and both branches read it.
    ranged = df.repartitionByRange(n, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbered = ranged.withColumn("_pos", F.row_number().over(within))
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running sum runs over at most ``n`` rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_total"))
    out = numbered.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_bucket", "_pos", "_offset", "_total")


def wrap_neighbours(keys: DataFrame, key: str, higher: str = "prev", lower: str = "next",
                    buckets: int | None = None) -> DataFrame:
    """For each distinct key: the next higher and next lower key, wrapping around.

    Past the largest key ``higher`` wraps to the smallest; below the smallest
    ``lower`` wraps to the largest. A single key is its own neighbour.
    """
    n = _bucket_count(keys, buckets)
    distinct = keys.select(key).distinct()
    ranged = distinct.withColumn("_bucket", numeric_buckets(distinct, key, n))
    within = Window.partitionBy("_bucket").orderBy(key)
    local = (ranged.withColumn("_up", F.lead(key).over(within))
             .withColumn("_down", F.lag(key).over(within)))
    edges = ranged.groupBy("_bucket").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    # Bucket boundaries: one row per bucket, so this window stays tiny.
    order = Window.orderBy("_bucket")
    everything = Window.partitionBy()
    bounds = edges.select(
        "_bucket",
        F.lead("_lo").over(order).alias("_next_lo"),
        F.lag("_hi").over(order).alias("_prev_hi"),
        F.min("_lo").over(everything).alias("_min"),
        F.max("_hi").over(everything).alias("_max"))
    joined = local.join(F.broadcast(bounds), "_bucket")
    # Buckets may be empty, so fall back along the bounds, then wrap.
    return joined.select(
        key,
        F.coalesce("_up", "_next_lo", "_min").alias(higher),
        F.coalesce("_down", "_prev_hi", "_max").alias(lower))


def running_max_before(df: DataFrame, order: str, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add the maximum of ``value`` over all rows with a smaller ``order`` key.

    Computed inside ordered buckets of the numeric ``order`` column plus a
    prefix maximum over the bucket tops (one row per bucket), so no task ever
    holds the whole input.
    """
    n = _bucket_count(df, buckets)
    ranged = df.withColumn("_bucket", numeric_buckets(df, order, n))
    earlier = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(earlier))
    tops = ranged.groupBy("_bucket").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select("_bucket", F.max("_top").over(before).alias("_prefix"))
    out = local.join(F.broadcast(prefix), "_bucket")
    return out.withColumn(name, F.greatest("_local", "_prefix")).drop("_bucket", "_local", "_prefix")


def group_positions(df: DataFrame, keys: list[str], order: str, name: str = "position",
                    buckets: int | None = None) -> DataFrame:
    """1-based position of each row within its group, by ``order`` (unique within a group).

    Rows are bucketed by ranges of the numeric ``order`` column, so one group
    spans several buckets: a group holding a large share of all rows is
    numbered by many tasks, each adding the sizes of the group's earlier
    buckets, which come from a table of at most one row per (bucket, group).
    """
    n = _bucket_count(df, buckets)
    ranged = df.withColumn("_bucket", numeric_buckets(df, order, n))
    within = Window.partitionBy("_bucket", *keys).orderBy(order)
    numbered = ranged.withColumn("_pos", F.row_number().over(within))
    sizes = numbered.groupBy("_bucket", *keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    out = numbered.join(offsets, ["_bucket", *keys])
    return out.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_bucket", "_pos", "_offset")


def last_known(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add the last non-NULL ``value`` of each row's group up to it (or, if not ``inclusive``, before it).

    ``bucket`` cuts the order into stretches, so a group that holds a large
    share of all rows is scanned by many tasks. Each stretch starts with what
    the earlier ones ended with, from a table of at most one row per group and stretch.
    """
    ranged = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    ends = ranged.groupBy(*keys, "_bucket").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier)).drop("_end")
    found = ranged.withColumn(name, F.last(value, ignorenulls=True).over(within)).join(carried, [*keys, "_bucket"])
    return found.withColumn(name, F.coalesce(name, "_carried")).drop("_bucket", "_carried")
