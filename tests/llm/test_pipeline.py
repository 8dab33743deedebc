"""Pipeline stages on rows without ids, with repeated ids and with columns named like their own. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlytics.llm import decontamination, lines, minhash, mixing, quality

DOCS = "doc_id long, text string, source string, n_chars long, copies string, lines_removed string, _row string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "c", "l", "r") for i, t, s in rows], DOCS)


def found(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_copies_are_found_among_rows_without_ids_and_with_equal_ids(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = table(spark, [(None, a, "x"), (7, a, "x"), (5, a.upper(), "x"), (None, b, "x"), (None, b, "y"), (9, c, "x"), (9, c, "x"), (9, b + " end", "x"),
                         (None, None, "x"), (1, None, "x"), (2, "", "x")])
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert found(kept) == sorted([(5, a.upper()), (9, b + " end"), (9, c), (None, None), (1, None), (2, "")], key=str)


@pytest.mark.parametrize("part_bytes", [10**6, 100])
def test_each_row_is_judged_by_its_own_text(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    item, clean = prose(4, 30), prose(5, 60)
    docs = table(spark, [(None, "so " + item, "x"), (None, clean, "x"), (3, item, "x"), (3, clean, "x"), (4, None, "x")])
    items = spark.createDataFrame([(1, item), (2, prose(6, 30))], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert found(kept) == sorted([(None, clean), (3, clean), (4, None)], key=str)


def test_bad_texts_go_also_without_an_id(spark):
    good, bad = [prose(i, 60) for i in range(100, 160)], ["click win " * 30 + prose(i, 5) for i in range(200, 260)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    docs = table(spark, [*rows, (None, good[0], "x"), (None, bad[0], "x"), (0, bad[1], "x")])
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert found(kept) == sorted([(i, t) for i, t in enumerate(good)] + [(None, good[0])], key=str)


def test_mix_takes_rows_one_by_one(spark):
    docs = table(spark, [(None if i % 2 else i // 8, prose(i, 20), f"s{i % 3}") for i in range(120)])
    out = mixing.take_mix(docs)
    sizes = {r["source"]: r["taken"] for r in out.groupBy("source").agg(F.sum(F.col("copies") * 20).alias("taken")).collect()}
    assert out.columns == [*[c for c in docs.columns if c != "copies"], "copies"]
    assert out.count() == out.select("text").distinct().count()
    assert all(abs(sizes[f"s{k}"] - 2400 * (k + 1) / 6) <= 20 for k in range(3))


def test_a_column_named_like_the_count_is_replaced(spark):
    line = prose(8, 60)
    out = lines.remove_repeated_lines(table(spark, [(1, line, "x"), (2, f"{line}\nmore", "x")]))
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in out.collect()} == {1: (line, 0), 2: ("more", 1)}


@pytest.mark.parametrize("empty", [False, True])
def test_whole_run(spark, scratch, empty):
    item = prose(300, 40)
    rows = [] if empty else [*[(i, prose(i, 60), f"s{i % 2}") for i in range(40)], (40, prose(0, 60), "s0"), (None, prose(1, 60), None),
                             (None, item, "s0"), (41, item + " it goes on", "s1"), (42, None, "s1"), (43, "", None)]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([] if empty else [(i, 1) for i in range(44)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([] if empty else [("1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    texts = [r["text"] for r in corpus_pipeline.run(spark, scratch).collect()]
    assert len(texts) == len(set(texts)) and set(texts) <= {prose(i, 60) for i in range(40)}
    assert empty or len(texts) >= 30
