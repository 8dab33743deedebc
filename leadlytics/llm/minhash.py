"""Near-duplicate texts by ProbMinHash signatures, banding and verification.

A text is a set of word shingles. Every shingle is a Poisson process whose rate
is its weight: each arrival picks one of the signature's registers, and a
register keeps the shingle that arrived first. A text's processes stop as soon
as no later arrival can win a register. Two texts agree in a register with a
probability equal to their probability Jaccard similarity. All shingles weigh
the same, however often they occur, so that this is the similarity of the sets
that decides about links.

Texts that agree in a band of registers meet in a bucket. Every member is first
compared with two pivots, the text with the most exact copies and the one with
the smallest id. In a large family of texts, some are similar to each other but
to no pivot. Where that leaves a bucket in several classes, all members of
different classes are compared, in blocks that return a few links and never
their pairs. A pair counts as linked only after its full shingle sets have been
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches, numbered
from leadlytics.llm.textarrays import ALPHANUMERIC, Texts, blocks, join_hash, mix, rows_of, word_hashes
from leadlytics.operators.components import connected_components
from leadlytics.sources.sinks import stored

BANDS, REGISTERS_PER_BAND = 32, 4
#: Texts on either side of one comparison of blocks, shingles in one matrix product, and pairs that share a rare shingle.
BLOCK, COLUMNS, RARE = 500, 4_096, 16
#: Ids up to this many (8 bytes each) are sent to every task to pick texts; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text (row, hash), and a hash of each text's whole word sequence.

    A text with fewer words than ``size`` is one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts, ALPHANUMERIC)
    rows, counts = rows_of(bounds), np.diff(bounds)
    place = np.arange(len(words)) - bounds[:-1][rows]
    value = words.copy()
    for k in range(1, size):
        follower = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
        value = np.where(place + k < counts[rows], join_hash(value, follower), value)
    whole = np.zeros(len(texts), np.uint64)
    np.add.at(whole, rows, mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    first = place <= np.maximum(counts[rows] - size, 0)
    rows, value = rows[first], value[first]
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    rows, value = rows[order], value[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (value[1:] != value[:-1]))[:len(rows)])
    return rows[new], value[new], whole


def signatures(rows: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash: for each text and register the item that arrived first."""
    earliest, winner = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, arrival, burst = np.zeros(len(items)), 0, 1
    while len(items):
        numbers = np.arange(arrival, arrival + burst, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
        random = mix(items[:, None] + numbers[None, :])
        gap = -np.log(((random >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
        times = time[:, None] + np.cumsum(gap, axis=1) / weights[:, None]
        slot = (rows[:, None] * registers + (mix(random) % np.uint64(registers)).astype(np.int64)).ravel()
        flat = times.ravel()
        useful = np.flatnonzero(flat < earliest[slot])
        slot, flat = slot[useful], flat[useful]
        np.minimum.at(earliest, slot, flat)
        won = flat == earliest[slot]
        winner[slot[won]] = items[useful[won] // burst]
        time, arrival = times[:, -1], arrival + burst
        # Nothing that arrives after a text's latest register can win there any more.
        going = time < earliest.reshape(texts, registers).max(axis=1)[rows]
        rows, items, weights, time = rows[going], items[going], weights[going], time[going]
        burst = min(2 * burst, max(1, 500_000 // max(1, len(items))), 256)
    return winner.reshape(texts, registers)


def _sign(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    for texts in blocks(batch.column("text"), 1_000_000):
        rows, items, whole = shingles(texts, size)
        signature = signatures(rows, items, np.ones(len(items)), len(texts), BANDS * REGISTERS_PER_BAND)
        signature = signature.reshape(len(texts), BANDS, REGISTERS_PER_BAND)
        band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
        for k in range(REGISTERS_PER_BAND):
            band = join_hash(band, signature[:, :, k])
        filled = np.zeros(len(texts), bool)
        filled[rows] = True
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64()),
            pa.array(whole.view(np.int64), mask=~filled), pa.ListArray.from_arrays(offsets, band.ravel().view(np.int64)),
        ], ["doc_id", "words", "bands"])


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    for texts in blocks(batch.column("text")):
        rows, items, _ = shingles(texts, size)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64()),
            pa.ListArray.from_arrays(offsets, (items >> np.uint64(32)).astype(np.uint32).view(np.int32))], ["node", "items"])


def common_items(rows: np.ndarray, items: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many items each set marked in ``left`` shares with each of the other sets."""
    place = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
    column = np.unique(items, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    side = left[rows]
    (x, i), (y, j) = (place[rows[side]], column[side]), (place[rows[~side]], column[~side])
    width = int(column.max(initial=-1)) + 1
    held, met = np.bincount(i, minlength=width), np.bincount(j, minlength=width)
    # Items that few sets hold are counted pair by pair, the others by matrix products.
    shape = int(left.sum()), int((~left).sum())
    rare = held * met <= RARE
    some = np.flatnonzero(rare[i])
    times = met[i[some]]
    other = np.repeat((np.cumsum(met) - met)[i[some]] - np.cumsum(times) + times, times) + np.arange(times.sum())
    common = np.bincount(np.repeat(x[some], times) * shape[1] + y[other], minlength=shape[0] * shape[1]).reshape(shape).astype(np.float32)
    wide = np.flatnonzero(~rare)
    for first in range(0, len(wide), COLUMNS):
        number = np.full(width, -1)
        number[wide[first:first + COLUMNS]] = np.arange(len(wide[first:first + COLUMNS]))
        a, b = (np.zeros((size, min(COLUMNS, len(wide) - first)), np.float32) for size in shape)
        for matrix, row, at in ((a, x, number[i]), (b, y, number[j])):
            matrix[row[at >= 0], at[at >= 0]] = 1
        common += a @ b.T
    return common


def _join_classes(table: pa.Table, similarity: float) -> pa.Table:
    """Compare two blocks of a bucket; ties each class to the smallest one that it reaches there."""
    items, seeks = table["items"].combine_chunks(), table["seeks"].to_numpy(zero_copy_only=False)
    size, name = items.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), table["class"].to_numpy()
    common = common_items(np.repeat(np.arange(len(size)), size), items.flatten().to_numpy(), seeks)
    a, b = name[seeks], name[~seeks]
    linked = common >= similarity * (size[seeks][:, None] + size[~seeks][None, :] - common.astype(float))
    x, y = np.nonzero(linked & (a[:, None] != b[None, :]))
    names, number = np.unique(np.concatenate([a[x], b[y]]), return_inverse=True)
    lowest, x, y = np.arange(len(names)), number[:len(x)], number[len(x):]
    while (lowest[x] != lowest[y]).any():
        np.minimum.at(lowest, x, lowest[y])
        np.minimum.at(lowest, y, lowest[x])
    return pa.table({"a": names, "b": names[lowest]})


def links_between_classes(members: DataFrame, pivots: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of classes that hold texts of one bucket similar to each other.

    Members outside a bucket's largest class seek partners among all members,
    so a bucket that is nearly one class costs little.
    """
    rest = stored(members.join(pivots, "band").where(~F.array_contains("pivots", F.col("node"))).join(classes, "node", "left")
                  .select("band", "node", F.coalesce("component", "node").alias("class")), "bucket-members")
    sizes = (rest.groupBy("band", "class").count().groupBy("band")
             .agg(F.max_by("class", "count").alias("largest"), F.ceil(F.sum("count") / BLOCK).alias("member_blocks"),
                  F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("seeker_blocks"))
             .where("seeker_blocks > 0"))
    seeks = F.col("seeks")
    placed = (rest.join(sizes, "band").withColumn("seeks", F.explode(F.array(F.lit(True), F.lit(False))))
              .where(~seeks | (F.col("class") != F.col("largest")))
              .withColumn("mine", F.pmod(F.xxhash64("node"), F.when(seeks, F.col("seeker_blocks")).otherwise(F.col("member_blocks"))))
              .withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), F.when(seeks, F.col("member_blocks"))
                                                         .otherwise(F.col("seeker_blocks")) - 1)))
              .select("node", "class", "seeks", "band", F.when(seeks, F.col("mine")).otherwise(F.col("theirs")).alias("seeker_block"),
                      F.when(seeks, F.col("theirs")).otherwise(F.col("mine")).alias("member_block")))
    return placed.join(sets, "node").groupBy("band", "seeker_block", "member_block").applyInArrow(
        lambda table: _join_classes(table, similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """Return ``doc_id, class_id, kept`` for every row of ``docs``.

    Texts with the same words, and texts whose sets of ``shingle``-word runs
    have a Jaccard similarity of at least ``similarity``, are linked; linked
    texts form a class, named by its smallest ``doc_id``, which is the one to
    keep. Words are compared in lower case and without punctuation. Null and
    empty texts are classes of their own; rows without an id have no class and
    are kept; repeated rows share their class. Only ``doc_id`` and ``text``
    are read.
    """
    signed = stored(map_batches(docs.select("doc_id", "text"), lambda batch: _sign(batch, shingle),
                                "doc_id long, words long, bands array<long>"), "signatures")
    usable = signed.where("doc_id is not null and words is not null")
    # One text per set of exact copies goes on; the copies come back at the end.
    copies = stored(usable.groupBy("words").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "copies")
    chosen = (usable.join(copies, (usable["words"] == copies["words"]) & (usable["doc_id"] == copies["node"]))
              .select("node", "copies", "bands"))
    members = chosen.select("node", "copies", F.explode("bands").alias("band"))
    rank = F.shiftleft(F.least("copies", F.lit(2**30)), 32) + F.shiftrightunsigned(F.xxhash64("node"), 32)
    pivots = (members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.max_by("node", rank).alias("top"))
              .where("low < high").select("band", F.array_distinct(F.array("low", "top")).alias("pivots")))
    pairs = (members.join(pivots, "band").select("node", F.explode("pivots").alias("pivot")).where("node <> pivot")
             .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct())
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("wanted")).union(pairs.select("b")).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = stored(map_batches(docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi"),
                              lambda batch: _sets(batch, shingle), "node long, items array<int>")
                  .dropDuplicates(["node"]), "shingle-sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("items").alias("right")), "b")
            .withColumn("common", F.size(F.array_intersect("left", "right"))))
    links = both.where(F.col("common") >= F.lit(similarity) * (F.size("left") + F.size("right") - F.col("common")))
    classes = connected_components(links.select("a", "b"))
    joined = connected_components(links_between_classes(members, pivots, classes, sets, similarity))
    named = (copies.join(classes, "node", "left").select("words", F.coalesce("component", "node").alias("class"))
             .join(joined.withColumnRenamed("node", "class"), "class", "left")
             .select("words", F.coalesce("component", "class").alias("class_id")))
    found = signed.select("doc_id", "words").join(named, "words", "left")
    class_id = F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return found.select("doc_id", class_id.alias("class_id"),
                        F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """``docs`` with one row of every class of near-duplicates; columns stay as they are.

    The row with the smallest ``doc_id`` stays. Repeated rows are copies like
    any other, and rows without an id are compared too but stay only where no
    row of their class has one. Texts without words are no copies of each other.
    """
    rows, row = numbered(docs)
    classes = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), similarity, shingle)
    best = (classes.select(F.col("doc_id").alias(row), "class_id").join(rows.select(row, "doc_id"), row)
            .groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("best")))
    return rows.join(best.select(F.col(f"best.{row}").alias(row)), row, "left_semi").drop(row)
