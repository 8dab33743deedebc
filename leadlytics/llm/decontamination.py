"""Find benchmark passages in training texts with suffix arrays.

Each block of training texts gets a suffix array: the start positions of its
word suffixes, sorted by their next words. The suffixes of every test item are
searched in it by bisection, which gives all places where a run of the item's
words occurs verbatim. The test items are the query set; they go to every
task, a large set in parts of bounded size, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlytics.llm.common import map_batches, numbered
from leadlytics.llm.textarrays import ALPHANUMERIC, blocks, rows_of, word_hashes
from leadlytics.sources.sinks import stored

SCHEMA = ("doc_id long, n_words long, n_hit long, longest long, item_ids array<long>, "
          "hit_starts array<int>, hit_ends array<int>")
#: Test items are sent to the tasks in parts of about this many bytes of text; as search tables they take some 25 times that.
PART_BYTES = 8_000_000


class TestSuffixes:
    """The test items' words as small numbers, and every window of them packed into sort keys."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, window: int):
        words, items, owners, lengths, parts, base = [], [], [], [], [], 0
        for block in blocks(texts):
            hashes, bounds = word_hashes(block, ALPHANUMERIC)
            for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                size = min(window, b - a)
                if size:
                    starts = np.arange(a, b - size + 1)
                    parts.append(starts + base)
                    items.append(np.full(len(starts), ids[block.first + row]))
                    owners.append(np.full(len(starts), len(owners)))
                    lengths.append(np.full(len(starts), size))
            words.append(hashes)
            base += len(hashes)
        words = np.concatenate([*words, np.zeros(0, np.uint64)])
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        self.window = window
        self.bits = max(1, int(len(self.vocabulary) + 1).bit_length())
        self.per_key = 63 // self.bits
        self.items = np.concatenate([*items, np.zeros(0, np.int64)])
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)])
        self.lengths = np.concatenate([*lengths, np.zeros(0, np.int64)])
        starts = np.concatenate([*parts, np.zeros(0, np.int64)])
        columns = [np.append(numbers + 1, np.zeros(window, np.int64))[starts + k] for k in range(window)]
        low = [np.where(k < self.lengths, c, 0) for k, c in enumerate(columns)]
        high = [np.where(k < self.lengths, c, 2**self.bits - 1) for k, c in enumerate(columns)]
        self.low, self.high = self.pack(low), self.pack(high, fill=2**self.bits - 1)
        # Pairs of words that start a window; a suffix that starts with no such pair matches nothing.
        self.shortest = int(self.lengths.min()) if len(self.lengths) else 0
        self.pairs = np.zeros(2**22, bool)
        if len(starts):
            self.pairs[self.pair(low[0], low[1] if window > 1 and self.shortest > 1 else 0)] = True

    def pair(self, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
        return (first * 1_000_003 + second) & (2**22 - 1)

    def pack(self, columns: list[np.ndarray], fill: int = 0) -> list[np.ndarray]:
        """Join word numbers into as few integers as hold them, in order."""
        keys = []
        for k in range(0, self.window, self.per_key):
            key = np.zeros(len(columns[0]), np.int64)
            for j in range(k, k + self.per_key):
                key = (key << self.bits) | (columns[j] if j < self.window else fill)
            keys.append(key)
        return keys

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of training words; 0 for words that no test item has."""
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def suffix_array(numbers: np.ndarray, bounds: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of the suffixes that can match, sorted by their next words, and those words as packed keys."""
    end = np.repeat(bounds[1:], np.diff(bounds))
    padded = np.append(numbers, np.zeros(tests.window, np.int64))
    follower = np.where(np.arange(len(numbers)) + 1 < end, padded[1:len(numbers) + 1], 0)
    starts = np.flatnonzero((numbers > 0) & tests.pairs[tests.pair(numbers, follower if tests.shortest > 1 else 0)])
    columns = [np.where(starts + k < end[starts], padded[starts + k], 0) for k in range(tests.window)]
    keys = tests.pack(columns)
    order = np.lexsort(keys[::-1])
    return starts[order], [key[order] for key in keys]


def bisect(keys: list[np.ndarray], wanted: list[np.ndarray], right: bool) -> np.ndarray:
    """Insertion place of every wanted key tuple in sorted key tuples."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        before, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted, strict=True):
            found = key[middle]
            before |= equal & (found < want)
            equal &= found == want
        before |= equal if right else False
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def match_lengths(found: np.ndarray, query: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Last window and length of every verbatim match: windows that go on together in text and item are one."""
    order = np.lexsort((found, found - query))
    found, query = found[order], query[order]
    goes_on = (np.diff(found) == 1) & (np.diff(query) == 1) & (np.diff(tests.owners[query]) == 0)
    last = np.flatnonzero(np.append(~goes_on, True)) if len(found) else np.zeros(0, np.int64)
    return found[last], np.diff(last, prepend=-1) - 1 + tests.lengths[query[last]]


def find_matches(batch: pa.RecordBatch, tests: TestSuffixes) -> Iterator[pa.RecordBatch]:
    """Words, hit words, their runs and the matched items of every text."""
    for texts in blocks(batch.column("text")):
        hashes, bounds = word_hashes(texts, ALPHANUMERIC)
        rows, marks = rows_of(bounds), np.zeros(len(hashes) + 1, np.int64)
        matched, longest = np.zeros((2, 0), np.int64), np.zeros(len(texts), np.int64)
        if len(hashes) and len(tests.items):
            places, keys = suffix_array(tests.numbers(hashes), bounds, tests)
            if len(places):
                first, last = bisect(keys, tests.low, False), bisect(keys, tests.high, True)
                count = last - first
                query = np.repeat(np.arange(len(count)), count)
                found = places[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(query))]
                np.add.at(marks, found, 1)
                np.add.at(marks, found + tests.lengths[query], -1)
                matched = np.unique(np.stack([rows[found], tests.items[query]]), axis=1)
                last, length = match_lengths(found, query, tests)
                np.maximum.at(longest, rows[last], length)
        hit = np.cumsum(marks)[:-1] > 0
        edge = np.zeros(len(hit) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1]))) if len(hit) else np.zeros(0, np.int64)
        ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1 if len(hit) else starts
        runs = np.searchsorted(starts, bounds)
        totals = np.append(0, np.cumsum(hit))
        offset = np.repeat(bounds[:-1], np.diff(runs))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").slice(texts.first, len(texts)).cast(pa.int64()), pa.array(np.diff(bounds)),
            pa.array(totals[bounds[1:]] - totals[bounds[:-1]]), pa.array(longest),
            pa.ListArray.from_arrays(np.searchsorted(matched[0], np.arange(len(texts) + 1)).astype(np.int32), matched[1]),
            pa.ListArray.from_arrays(runs.astype(np.int32), (starts - offset).astype(np.int32)),
            pa.ListArray.from_arrays(runs.astype(np.int32), (ends - offset).astype(np.int32)),
        ], ["doc_id", "n_words", "n_hit", "longest", "item_ids", "hit_starts", "hit_ends"])


def _join_matches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """One row per text from what it shares with each part of the test items."""
    out = []
    for row in batch.to_pylist():
        stretches: list[list[int]] = []
        for start, end in sorted(pair for found in row["found"] for pair in zip(found["hit_starts"], found["hit_ends"], strict=True)):
            if stretches and start <= stretches[-1][1]:
                stretches[-1][1] = max(end, stretches[-1][1])
            else:
                stretches.append([start, end])
        out.append({"doc_id": row["doc_id"], "n_words": row["n_words"], "n_hit": sum(b - a for a, b in stretches), "longest": row["longest"],
                    "item_ids": sorted({item for found in row["found"] for item in found["item_ids"]}),
                    "hit_starts": [a for a, _ in stretches], "hit_ends": [b for _, b in stretches]})
    numbers, places = pa.list_(pa.int64()), pa.list_(pa.int32())
    yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
                                                     ("item_ids", numbers), ("hit_starts", places), ("hit_ends", places)]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Match every text of ``docs`` against every run of ``window`` words of the ``benchmark`` items.

    Words are runs of ASCII letters and digits and of other characters beyond
    ASCII, compared in lower case for A-Z. An item with fewer words is one
    shorter run. Returns for each row ``doc_id, n_words, n_hit`` (words inside
    a match), ``longest`` (words of the longest verbatim match with one item), ``item_ids``
    (distinct, sorted) and the matched stretches as word positions
    ``hit_starts, hit_ends``. Null and empty texts have no words; null item ids
    and items without words match nothing; repeated items count once. Other
    columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))

    def search(texts: DataFrame, part: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        tests = TestSuffixes(table["item_id"].to_numpy(), pa.chunked_array(table["text"]).combine_chunks(), window)
        shared = docs.sparkSession.sparkContext.broadcast(tests)
        return map_batches(texts, lambda batch: find_matches(batch, shared.value), SCHEMA)

    if parts == 1:
        return search(docs.select("doc_id", "text"), 0)
    # Rows get numbers of their own, as ids may be missing or repeat. After the first part only matches are kept.
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"), "texts")
    found = None
    for part in range(parts):
        some = search(texts.select(F.col("row").alias("doc_id"), "text"), part)
        some = stored(some if part == 0 else some.where("n_hit > 0"), "matches")
        found = some if found is None else found.unionByName(some)
    joined = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.max("longest").alias("longest"),
        F.collect_list(F.struct("item_ids", "hit_starts", "hit_ends")).alias("found"))
    return map_batches(joined.join(texts.select("row", "doc_id"), "row").drop("row"), _join_matches, SCHEMA)


def contaminated() -> Column:
    """Whether at least one word in twenty lies inside a match."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Rows of ``docs`` whose own text is not contaminated, whether or not they have an id."""
    rows, row = numbered(docs)
    affected = find_contamination(rows.select(F.col(row).alias("doc_id"), "text"), benchmark, window).where(contaminated())
    return rows.join(affected.select(F.col("doc_id").alias(row)), row, "left_anti").drop(row)
