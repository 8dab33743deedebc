"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish
time is the number of words its source has sent up to and including it,
divided by the source's target. All documents, repeated as often as allowed,
are ordered by that time and taken until the total budget is spent, so at
every moment each source has sent its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.llm.common import numbered
from leadlytics.sources.sinks import stored

#: Rows summed by one window group, about. The number of groups grows with the table.
ROWS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Number of words between white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weight() -> Column:
    """Weights 1, 2, 3, 1, 2, ... over the sources in code-point order."""
    return (F.col("source_rank") - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight: Column, epochs: int = 3) -> DataFrame:
    """Words to take from each source: a share of all words by weight, at most ``epochs`` times the source.

    What a capped source leaves over is shared again by weight. ``weight`` may
    use ``source`` and ``source_rank`` (1-based, code-point order, null last).
    The windows here see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    ranked = (sources.withColumn("source_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("weight", weight.cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(epochs))))
    # Sources fill up in the order of most / weight. The common level reached is the
    # highest one at which the sources not yet full share what is left.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    return level.select("source", "source_size", F.least(
        F.col("most"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def take_mix(docs: DataFrame, copies: str = "copies", weight: Column | None = None, epochs: int = 3, seed: int = 17) -> DataFrame:
    """Rows of ``docs`` that the mix takes, with how often it uses each as ``copies`` (a column of that name is replaced)."""
    rows, row = numbered(docs.drop(copies))
    taken = (mix_sources(rows, weight, epochs, seed, row).where("taken > 0")
             .select(row, (F.col("taken") / F.col("size")).cast("int").alias(copies)))
    return rows.join(taken, row).drop(row)


def mix_sources(docs: DataFrame, weight: Column | None = None, epochs: int = 3, seed: int = 17, row: str | None = None) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` is the document's words times the number of its copies in the
    mix. Whole documents are taken, so a source misses its target by about
    one document. Null and empty texts have size 0 and are never taken, null
    sources form one source, repeated rows are rows of their own, and an empty
    table gives an empty result. Only ``doc_id``, ``text`` and ``source`` are
    read, and a column named by ``row``, which is returned first. The order
    is a hash of ``doc_id`` and ``seed``, so reruns agree.
    """
    keys = ["doc_id"] if row is None else [row, "doc_id"]
    sizes = stored(docs.select(*keys, "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id").alias("_order")), "mix-sizes")
    count, budget = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = min(20, max(8, (count // ROWS_PER_BUCKET).bit_length()))
    targets = source_targets(sizes, cyclic_weight() if weight is None else weight, epochs)

    # Words sent by a source up to each document: sums of earlier buckets plus a running sum in the bucket.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key")
    rows = sizes.withColumns({"_key": key, "_bucket": F.shiftright("_order", 64 - bits)})
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy("_key", "_bucket").agg(F.sum("size").alias("_sum"))
            .select("_key", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("_key", "_bucket").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    queued = (rows.withColumn("_sent", F.sum("size").over(within)).join(sums, ["_key", "_bucket"])
              .join(targets.select(key, "source_size", "target"), "_key")
              .select(*keys, "source", "size", "source_size", "target", "_order",
                      (F.col("_sent") + F.col("_before")).alias("_sent")))
    queued = stored(queued, "mix-queue")

    def finish(epoch: Column | int) -> Column:
        return (F.col("_sent") + F.col("source_size") * epoch) / F.col("target")

    # Cut the common order where the budget ends: whole ranges of virtual time first, then inside one range.
    steps = 2 ** bits
    sent = (queued.where("size > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .select("size", "_order", finish(F.col("_epoch")).alias("_time"))
            .withColumn("_range", F.least(F.floor(F.col("_time") * steps), F.lit(4 * steps)).cast("long")))
    ranges = sent.groupBy("_range").agg(F.sum("size").alias("_sum"))
    running = F.sum("_sum").over(Window.orderBy("_range"))
    cut = (ranges.withColumn("_until", running).where(F.col("_until") > budget)
           .orderBy("_range").select("_range", (F.col("_until") - F.col("_sum")).alias("_before")).first())
    if cut is None:
        taken = F.when(F.col("size") > 0, F.lit(epochs)).otherwise(0)
    else:
        order = Window.partitionBy("_range").orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, 0)
        last = (sent.where(F.col("_range") == cut["_range"])
                .withColumn("_total", F.sum("size").over(order) + cut["_before"]).where(F.col("_total") <= budget)
                .agg(F.max(F.struct("_time", "_order")).alias("last")).first()["last"])
        time, place = last if last else (cut["_range"] / steps, -2**63)
        taken = sum(F.when((finish(e) < time) | ((finish(e) == time) & (F.col("_order") <= place)), 1).otherwise(0)
                    for e in range(epochs))
        taken = F.when(F.col("size") > 0, taken).otherwise(0)
    return queued.select(*keys, "source", "size", "source_size", "target", (taken * F.col("size")).alias("taken"))
