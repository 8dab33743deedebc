"""Saved corpus jobs: each applies one operator to a whole table of a corpus folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.llm import (
    chat, decontamination, extraction, language_model, lines, minhash, mixing, pii, quality, repair, vectors, warc,
)
from leadlytics.llm.common import read
from leadlytics.session import new_run_folder


def joined_sha256(values: Column) -> Column:
    """Lower-case hex digest of an array's values joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Every document with later copies of repeated passages deleted."""
    docs = read(spark, root, "documents")
    return lines.remove_repeated_lines(docs).select("doc_id", "text", "lines_removed")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it repeats test items, and which."""
    found = decontamination.find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        joined_sha256(names).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"), "longest")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed by cyclic weights."""
    return mixing.mix_sources(read(spark, root, "documents")).drop("source")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return minhash.near_duplicates(read(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-equal embeddings with equal labels."""
    return vectors.linked_vectors(read(spark, root, "embeddings"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document. One document in five, by a hash of its id, is held out of training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, read(spark, root, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Pack conversations, read the packs back and describe each conversation found in them."""
    found = chat.read_packs(chat.pack_conversations(conversations))
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda x: x["loss"]), lambda x: x["text"]), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document. One document in seven, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern spans, and all spans found."""
    found = pii.find_personal_data(read(spark, root, "documents"))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[counted(kind) for kind in pii.KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every web page to compressed archives and return what they hold."""
    folder = new_run_folder(spark, "archives")
    warc.write_archives(read(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repaired_digests(turns: DataFrame) -> DataFrame:
    """Digest of each conversation's ``role:text`` lines. Texts pass by in order, so none is held with its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if digest is None or conv_id != last:
                    if digest is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode("utf-8", "surrogatepass"))
            yield table(done)
        if digest is not None:
            yield table([(last, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    lines_ = turns.select("conv_id", "part", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines_.repartition("conv_id").sortWithinPartitions("conv_id", "part", "step").select("conv_id", "line")
    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text's digest of all ``conversations``, also those that no turn is left of."""
    audits, repaired = repair.repair_conversations(turns)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (audits, repaired_digests(repaired)):
        part = part.withColumnRenamed("conv_id", "_conv")
        ids = ids.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return ids.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
