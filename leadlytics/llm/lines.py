"""Delete repeated line runs, keeping the first copy in the corpus.

The corpus is a set of line-ID sequences, one per document. Prefix doubling
names the 1, 2, 4, 8, ... lines that follow every position: the name for 2k
lines is made of two names for k lines, so runs of any length compare in one
step and suffixes that share a run share its name. Grouping by name gives the
intervals of the suffix array whose common prefix holds at least
``min_words`` words; in each, every copy but the first is deleted. Intervals
that overlap in a document join to its maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadlytics.llm.common import map_batches
from leadlytics.llm.textarrays import Texts, blocks, find_words, join_hash, segment_hashes
from leadlytics.sources.sinks import stored


def split_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and word count of every line, and for each text the index of its first line (plus a last total)."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    filled = np.diff(texts.offsets) > 0
    starts = np.sort(np.concatenate([texts.offsets[:-1][filled], breaks + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:][filled], breaks]))
    # A text that ends in a line break has one last, empty line, which starts where the next text does.
    per_text = np.where(filled, 1 + np.searchsorted(breaks, texts.offsets[1:]) - np.searchsorted(breaks, texts.offsets[:-1]), 0)
    words = np.searchsorted(find_words(texts)[0], np.stack([starts, ends]))
    return starts, ends, words[1] - words[0], np.append(0, np.cumsum(per_text))


def repeated_run_names(texts: Texts, min_words: int) -> tuple[np.ndarray, ...]:
    """Lines that hold words, and the shortest runs of at least ``min_words`` words from and up to each of them.

    Returns the lines' byte starts and ends, their text bounds, and for each
    run its text, first line, number of lines and name.
    """
    starts, ends, words, bounds = split_lines(texts)
    full = np.flatnonzero(words)
    starts, ends, words, bounds = starts[full], ends[full], words[full], np.searchsorted(full, bounds)
    n, sizes = len(starts), np.append(0, np.cumsum(words))
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    limit, index = bounds[1:][rows], np.arange(n)
    forward = np.searchsorted(sizes, sizes[:-1] + min_words)       # one past the last line of the run from here
    backward = np.searchsorted(sizes, sizes[1:] - min_words, "right") - 1  # first line of the run up to here
    first = np.concatenate([index[forward <= limit], backward[backward >= bounds[:-1][rows]]])
    last = np.concatenate([forward[forward <= limit], index[backward >= bounds[:-1][rows]] + 1])
    first, length = np.unique(np.stack([first, last - first]), axis=1)
    name, names, step = segment_hashes(texts.data, starts, ends, fold_case=False), np.zeros(len(first), np.uint64), 1
    while len(first) and step <= length.max():
        here = (length >= step) & (length < 2 * step)
        names[here] = join_hash(join_hash(name[first[here]], name[first[here] + length[here] - step]),
                                length[here].astype(np.uint64))
        name = np.append(join_hash(name[:-step], name[step:]), np.zeros(min(step, n), np.uint64))[:n]
        step *= 2
    return starts, ends, bounds, rows[first], first, length, names.view(np.int64)


def _names(batch: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    ids = batch.column("doc_id").cast(pa.int64())
    for texts in blocks(batch.column("text")):
        *_, rows, _, _, names = repeated_run_names(texts, min_words)
        once = np.unique(np.stack([rows, names]), axis=1)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(once[0] + texts.first)), pa.array(once[1])], ["doc_id", "run"])


def _delete(batch: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    copied = batch.column("_runs")
    for texts in blocks(batch.column("text")):
        starts, ends, bounds, rows, first, length, names = repeated_run_names(texts, min_words)
        mine = copied.slice(texts.first, len(texts))
        sizes = mine.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        known = np.stack([np.repeat(np.arange(len(texts)), sizes), mine.flatten().to_numpy(zero_copy_only=False)])
        # Runs copied from earlier documents, and runs that this text has said before without overlap.
        pairs, group = np.unique(np.concatenate([np.stack([rows, names]), known], axis=1), axis=1, return_inverse=True)
        group = group.reshape(-1)
        earlier, earliest = np.zeros(pairs.shape[1], bool), np.full(pairs.shape[1], len(starts))
        earlier[group[len(rows):]] = True
        np.minimum.at(earliest, group[:len(rows)], first)
        gone = earlier[group[:len(rows)]] | (first >= earliest[group[:len(rows)]] + length)
        marks = np.zeros(len(starts) + 1, np.int64)
        np.add.at(marks, first[gone], 1)
        np.add.at(marks, first[gone] + length[gone], -1)
        dropped = np.cumsum(marks)[:-1] > 0
        totals = np.append(0, np.cumsum(dropped))
        removed = totals[bounds[1:]] - totals[bounds[:-1]]
        column = batch.column("text").slice(texts.first, len(texts)).cast(pa.large_string())
        kept = column.to_pylist() if removed.any() else None
        for row in np.flatnonzero(removed):
            data, begin, pieces = texts.data, texts.offsets[row], []
            for k in np.flatnonzero(dropped[bounds[row]:bounds[row + 1]]) + bounds[row]:
                pieces.append(data[begin:starts[k]].tobytes())
                begin = min(ends[k] + 1, texts.offsets[row + 1])
            pieces.append(data[begin:texts.offsets[row + 1]].tobytes())
            kept[row] = b"".join(pieces).decode().removesuffix("\n" if begin == texts.offsets[row + 1] else "")
        part = batch.slice(texts.first, len(texts)).drop_columns(["_runs"])
        part = part.set_column(part.schema.get_field_index("text"), "text",
                               column.cast(pa.string()) if kept is None else pa.array(kept, pa.string()))
        yield part.append_column("_removed", pa.array(removed))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, plus the number of deleted lines.

    A run is one or more consecutive lines (blank ones aside) that hold at
    least ``min_words`` words together. Its first copy is the one in the
    document with the smallest ``doc_id``, and there the first one. Rows with
    equal ``doc_id`` are versions of one document and are not compared with
    each other; rows without an id only lose what they repeat themselves. Null texts stay null and
    all other columns pass through, except that one named like ``removed`` is
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop(removed)
    runs = stored(map_batches(docs.select("doc_id", "text"), lambda batch: _names(batch, min_words),
                              "doc_id long, run long").where("doc_id is not null"), "line-runs")
    firsts = (runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("run", "first"))
    copied = (runs.join(firsts, "run").where("doc_id > first")
              .groupBy(F.col("doc_id").alias("_copy_id")).agg(F.collect_set("run").alias("_runs")))
    joined = docs.join(copied, docs["doc_id"] == copied["_copy_id"], "left").drop("_copy_id")
    schema = StructType([*docs.schema.fields, StructField("_removed", LongType())])
    out = map_batches(joined, lambda batch: _delete(batch, min_words), schema)
    return out.withColumnRenamed("_removed", removed)
