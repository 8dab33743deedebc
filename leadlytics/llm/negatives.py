"""Hard negatives for contrastive training, by slot-decomposed selection.

An anchor's positives are its nearest vectors of the same label. For each of
them, the hard negatives are the nearest vectors of other labels whose score
lies within a window below the positive's. These windows overlap. Their upper
limits cut the scores into disjoint slots, every task keeps only the best few
vectors of each slot, and a window's answer is the best of its own slot and all
lower ones. So one pass over the vectors serves all windows of all anchors.

Anchors and vectors are dealt into blocks by a hash of their ids; each pair of
blocks is one matrix product. No block grows with the data or with a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlytics.sources.sinks import stored

#: Vectors in a block, and anchors multiplied with a block at once.
BLOCK, ANCHORS = 16_384, 256
FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("other_id", pa.int64()), ("score", pa.int64())])


def usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows that take part, one for each ``vec_id`` (the least by label, then vector)."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~broken)
    row = F.min(F.struct("label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))).alias("row")
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*").withColumn(
        "width", F.size("embedding"))


def _matrix(table: pa.Table, levels: int) -> np.ndarray:
    """Vectors in whole steps of ``1/levels``."""
    values = table.column("embedding").combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(levels * values.reshape(len(table), -1))


def exact(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which all inner products of whole-numbered vectors are exact."""
    largest = np.sqrt((left**2).sum(axis=1).max() * (right**2).sum(axis=1).max())  # bounds every partial sum
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def leading(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row; the lower column wins ties."""
    none = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores = np.where(allowed, scores, none)
    if not scores.shape[1]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero((scores >= least) & (scores > none))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _compare(anchors: pa.Table, others: pa.Table, k: int, levels: int) -> pa.Table:
    """Best ``k`` vectors per anchor and slot in one block.

    Without slots these are vectors of the anchor's label, else of other labels.
    """
    if not len(anchors) or not len(others):
        return FOUND.empty_table()
    others = others.sort_by("vec_id")  # the lower id wins ties
    left, right = _matrix(anchors, levels), _matrix(others, levels)
    kind = exact(left, right)
    left, right = left.astype(kind), right.astype(kind).T
    ids, labels = others.column("vec_id").to_numpy(), others.column("label").to_numpy()
    own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    slotted, out = "tops" in anchors.column_names, []

    def keep(slot: int, chunk: slice, columns: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        row, column = leading(scores, allowed, k)
        out.append((own_ids[chunk][row], np.full(len(row), slot, np.int32), ids[columns][column], scores[row, column].astype(np.int64)))

    if slotted:
        # Slot j holds scores above the next upper limit, up to limit j; the last one ends at the lowest lower limit.
        tops = np.array(anchors.column("tops").to_pylist(), np.int64).astype(kind)
        everything = np.arange(len(ids))
        for first in range(0, len(own_ids), ANCHORS):
            chunk = slice(first, first + ANCHORS)
            scores = left[chunk] @ right
            other = own_labels[chunk, None] != labels
            for slot in range(tops.shape[1] - 1):
                allowed = other & (scores <= tops[chunk, slot, None]) & (scores > tops[chunk, slot + 1, None])
                if allowed.any():
                    keep(slot, chunk, everything, scores, allowed)
    else:
        by_label, anchor_order = np.argsort(labels, kind="stable"), np.argsort(own_labels, kind="stable")
        own_ids, own_labels, left = own_ids[anchor_order], own_labels[anchor_order], left[anchor_order]
        for label in np.unique(own_labels):
            columns = by_label[np.searchsorted(labels[by_label], label):np.searchsorted(labels[by_label], label, "right")]
            start, end = np.searchsorted(own_labels, label), np.searchsorted(own_labels, label, "right")
            for first in range(start, end, ANCHORS):
                chunk = slice(first, min(end, first + ANCHORS))
                keep(0, chunk, columns, left[chunk] @ right[:, columns], own_ids[chunk, None] != ids[columns])
    parts = [np.concatenate(column) for column in zip(*out, strict=True)] if out else [[]] * 4
    return pa.Table.from_arrays([pa.array(part, field.type) for part, field in zip(parts, FOUND, strict=True)], schema=FOUND)


def _best(anchors: DataFrame, others: DataFrame, blocks: tuple[int, int], k: int, levels: int) -> DataFrame:
    """The best ``k`` vectors of every anchor and slot, over all pairs of blocks."""
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[0])).alias("_anchors")
    theirs = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1])).alias("_others")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
             for n, name in zip(blocks, ("_anchors", "_others"), strict=True)]
    keys = ["width", "_anchors", "_others"]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compare(left, right, k, levels)

    others = others.toDF(*others.columns)  # new columns, as both sides come from one table
    found = anchors.select("*", mine, every[1]).groupBy(*keys).cogroup(others.select("*", theirs, every[0]).groupBy(*keys)).applyInArrow(
        run, "anchor_id long, slot int, other_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, levels: int = 256) -> DataFrame:
    """Return the hard negatives of each anchor and positive, best first.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are the rows
    where ``is_anchor`` holds. Components are rounded down to whole steps of
    ``1/levels``, which makes all scores whole numbers; higher is nearer, and
    the lower id wins ties. A positive with score p takes up to ``negatives``
    rows of other labels that score from ``low`` to ``high`` percent of p.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Of rows with equal ids one counts. Vectors are
    compared with those of their own width. Anchors without a positive, and
    positives without a negative, return nothing, as does an empty table.
    Other columns are ignored. Scores beyond 64 bits are not defined.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = stored(usable(vectors, is_anchor), "vectors")
    size = rows.agg(F.count_if("anchor").alias("anchors"), F.count(F.lit(1)).alias("all")).first()
    blocks = (-(-size["anchors"] // BLOCK) or 1, -(-size["all"] // BLOCK) or 1)
    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def share(percent: int) -> str:
        """That many percent of the score, rounded down, without leaving 64 bits."""
        return f"score DIV 100 * {percent} + score % 100 * {percent} DIV 100"

    # A window below a negative score is empty.
    near = stored(_best(anchors, others, blocks, positives, levels).where("score >= 0").select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), "place",
        F.expr(share(high)).alias("top"), F.expr(f"score - ({share(100 - low)})").alias("bottom")), "positives")
    limits = near.groupBy("anchor_id").agg(F.reverse(F.sort_array(F.collect_list("top"))).alias("tops"), F.min("bottom").alias("lowest"))
    padded = F.concat("tops", F.array_repeat(F.col("lowest") - 1, positives + 1 - F.size("tops"))).alias("tops")
    slotted = anchors.join(limits.select(F.col("anchor_id").alias("vec_id"), padded), "vec_id")

    best = _best(slotted, others, blocks, negatives, levels).drop("place")
    merged = near.join(best, "anchor_id").where("slot >= place - 1 AND score BETWEEN bottom AND top")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
