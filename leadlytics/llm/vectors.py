"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centres are fitted on a bounded sample; every vector is then assigned. A
vector belongs to the cell of its nearest centre and also visits each later
cell whose border lies no farther than a linked partner can be, so no link is
lost. Within a cell, blocks of visitors meet blocks of members in one matrix
product each. A block returns one count per vector and a few links that keep
its linked vectors connected, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches
from leadlytics.operators.components import connected_components
from leadlytics.sources.sinks import stored

#: Vectors that the centres are fitted on, vectors for each centre, and the most centres.
SAMPLE, PER_CENTRE, MOST_CENTRES = 20_000, 4_000, 4_096
#: Vectors on either side of one matrix product.
BLOCK = 1_000


def fit_centres(sample: np.ndarray, centres: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Spherical k-means: unit centres that vectors are assigned to by largest cosine."""
    random = np.random.default_rng(seed)
    found = sample[random.permutation(len(sample))[:centres]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ found.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 2000 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-300), found)
    return found


def assign(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home cell of every unit vector, and its (vector, cell) visits: at home and in later cells within ``reach`` of a border.

    Of two vectors at most ``reach`` apart, the one with the earlier home
    always visits the other's.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    visits = (near[np.arange(len(home)), home][:, None] - near) <= reach * gap[home] + 1e-9
    visits &= np.arange(len(centres)) > home[:, None]
    visits[np.arange(len(home)), home] = True
    return home, *np.nonzero(visits)


def compare(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a cosine of at least ``threshold``."""
    return left @ right.T >= threshold


def block_links(table: pa.Table, threshold: float) -> pa.Table:
    """Compare one block of visitors with one block of members of a cell."""
    node, weight = table["node"].to_numpy(), table["copies"].to_numpy()
    visitor, guest = (table[name].to_numpy(zero_copy_only=False) for name in ("visits", "guest"))
    unit = np.stack(table["unit"].to_numpy(zero_copy_only=False)) if len(node) else np.zeros((0, 1))
    a, b = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    linked = compare(unit[a], unit[b], threshold) & (node[a][:, None] != node[b][None, :])
    count = linked @ weight[b]
    # Members of one cell all visit each other; a guest is not visited back, so its links count on both sides here.
    back = weight[a[guest[a]]] @ linked[guest[a]]
    # Smallest node that each one reaches inside the block.
    low_a, low_b = node[a].copy(), node[b].copy()
    x, y = np.nonzero(linked)
    while len(x):
        before = low_a.sum() + low_b.sum()
        np.minimum.at(low_a, x, low_b[y])
        np.minimum.at(low_b, y, low_a[x])
        if low_a.sum() + low_b.sum() == before:
            break
    return pa.table({"node": np.concatenate([node[a], node[b]]), "root": np.concatenate([low_a, low_b]),
                     "links": np.concatenate([count, back]).astype(np.int64)})


def _place(batch: pa.RecordBatch, centres: dict[int, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    widths = batch.column("width").to_numpy()
    for width in np.unique(widths):
        some = batch.take(pa.array(np.flatnonzero(widths == width)))
        if width in centres:
            home, row, cell = assign(np.stack(some.column("unit").to_numpy(zero_copy_only=False)), centres[width], reach)
        else:
            home, row, cell = np.zeros(len(some), np.int64), np.arange(len(some)), np.zeros(len(some), np.int64)
        rows, cell = np.concatenate([np.arange(len(home)), row]), np.concatenate([home, cell])
        yield some.take(pa.array(rows)).append_column("cell", pa.array(cell)).append_column(
            "visits", pa.array(np.arange(len(rows)) >= len(home))).append_column("guest", pa.array(cell != home[rows]))


def _centres(chosen: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each width of vectors that fills more than one cell."""
    found = {}
    for width, number in chosen.groupBy("width").count().where(F.col("count") >= 2 * PER_CENTRE).collect():
        fraction = min(1.0, 1.2 * SAMPLE / number)
        sample = chosen.where((F.col("width") == width) & (F.pmod(F.xxhash64("node", F.lit(3)), F.lit(10**6)) < fraction * 10**6))
        sample = np.array([row[0] for row in sample.select("unit").limit(SAMPLE).toLocalIterator()]).reshape(-1, width)
        found[width] = fit_centres(sample, min(number // PER_CENTRE, MOST_CENTRES))
    return found


def linked_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two vectors are linked if they are equally long, their labels are equal and not null, and the
    cosine of their ``embedding`` arrays is at least ``threshold``, computed in
    double precision. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, and the vector with
    that id is kept. Null, zero, non-finite and incomplete vectors have no
    links; repeated rows are vectors of their own.
    """
    spark = embeddings.sparkSession
    values = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = (F.col("label").isNotNull() & F.coalesce(length > 0, F.lit(False))
              & F.coalesce(length < float("inf"), F.lit(False)))
    rows = (embeddings.select("vec_id", "label", values.alias("values"), F.when(usable, length).alias("length"))
            .withColumn("unit", F.when(F.col("length").isNotNull(), F.transform("values", lambda x: x / F.col("length"))))
            .select("vec_id", "label", "unit", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit")).alias("key"),
                    F.size("unit").alias("width")))
    rows = stored(rows, "unit-vectors")
    # One vector per set of exact copies goes on.
    copies = stored(rows.where("key is not null and vec_id is not null").groupBy("key")
                    .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-copies")
    if copies.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    chosen = (rows.join(copies, (rows["key"] == copies["key"]) & (rows["vec_id"] == copies["node"]))
              .select("node", "copies", "label", "width", "unit").dropDuplicates(["node"]))
    reach = float(np.sqrt(2 - 2 * threshold))  # distance of two unit vectors just at the threshold
    shared = spark.sparkContext.broadcast(_centres(chosen))
    placed = stored(map_batches(chosen, lambda batch: _place(batch, shared.value, reach),
                                "node long, copies long, label int, width int, unit array<double>, cell long, visits boolean, guest boolean"),
                    "placed-vectors")
    # A crowded cell is cut into blocks on both sides; every visitor block meets every member block once.
    cell = ["label", "width", "cell"]
    sizes = (placed.groupBy(*cell).agg(F.ceil(F.sum((~F.col("visits")).cast("long")) / BLOCK).alias("member_blocks"),
                                       F.ceil(F.sum(F.col("visits").cast("long")) / BLOCK).alias("visitor_blocks"))
             .where("member_blocks > 0"))
    mine = F.when(F.col("visits"), F.col("visitor_blocks")).otherwise(F.col("member_blocks"))
    theirs = F.when(F.col("visits"), F.col("member_blocks")).otherwise(F.col("visitor_blocks"))
    blocks = (placed.join(sizes, cell).withColumn("mine", F.pmod(F.xxhash64("node"), mine))
              .withColumn("theirs", F.explode(F.sequence(F.lit(0).cast("long"), theirs - 1)))
              .select("node", "copies", "unit", "visits", "guest", *cell,
                      F.when(F.col("visits"), F.col("mine")).otherwise(F.col("theirs")).alias("visitor_block"),
                      F.when(F.col("visits"), F.col("theirs")).otherwise(F.col("mine")).alias("member_block")))
    found = stored(blocks.groupBy(*cell, "visitor_block", "member_block").applyInArrow(
        lambda table: block_links(table, threshold), "node long, root long, links long"), "vector-links")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (copies.join(counts, "node", "left").join(classes, "node", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id", "key").join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
