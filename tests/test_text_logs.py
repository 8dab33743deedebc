"""A log lands alike from Parquet, JSON lines and CSV. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import spark_rows
from leadlytics.plans import jobs
from leadlytics.sources.landed import BROKEN, CSV_FORM, read_text_log
from leadlytics.sources.schemas import LEAD_SUBMISSIONS

TEXTS = ["", None, " outer blanks ", "a,b;c", 'say "yes"', '"', "back\\slash", "\\", "two\nlines", "three\r\nlines\r", "\n", "'", "null", "NULL", "ünï\u2028 \U0001f600", "#", "\t"]


def records():
    start = dt.datetime(2024, 1, 5, 10, 0, 0, 250_000)
    for k, text in enumerate(TEXTS * 3):
        yield (k, start + dt.timedelta(seconds=k), "203.0.113.9", *[text if j in (k % 13, 5) else None for j in range(13)])


@pytest.mark.parametrize("form", ["json", "csv"])
def test_text_logs_land_unchanged(spark, scratch, tmp_path, form):
    rows, names = list(records()), LEAD_SUBMISSIONS.names
    bad = [("abc", rows[0][1], *rows[0][2:]), (99, "2024-13-45 00:00:00", *rows[0][2:])]
    mixed = [*rows[:10], bad[0], *rows[10:20], bad[1], *rows[20:]]
    with open(tmp_path / f"log.{form}", "w", newline="", encoding="utf-8") as file:
        if form == "csv":
            file.write(",".join(names) + "\n")
        for k, row in enumerate(mixed):
            if k == 5:
                file.write("broken\n")
            if form == "json":
                file.write(json.dumps({n: str(v) if n == "received_at" else v for n, v in zip(names, row, strict=True)}) + "\n")
            else:  # NULL is nothing, an empty text is quoted
                file.write(",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row) + "\n")
    landed, quarantined = jobs.land_text_log(spark, str(tmp_path), "lead_submissions", form, f"{scratch}/landed")
    assert spark_rows(landed)[1] == spark_rows(spark.createDataFrame(rows, LEAD_SUBMISSIONS))[1]
    found = quarantined.collect()
    assert len(found) == 3 and {r["log"] for r in found} == {"lead_submissions"}
    assert any(r["record"].strip() == "broken" for r in found) and any("abc" in r["record"] for r in found)


@pytest.mark.parametrize("stretch", [400, 3000])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, stretch):
    """Wherever a file is cut, its records are those of a reader that takes it whole, also around stray and open quotes."""
    names = LEAD_SUBMISSIONS.names
    long = ["x\n" * 400, '"\n",\n' * 150, "\n" * 300]
    stray = ['7,a"b,c"', '"8"x,"y" z,"', '"9,""', "", ' "', '"",""",', "\r", '"open', "1,2,3", 'closed",x']
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            file.write("\n" * part + ",".join(names) + "\n")
            for k, row in enumerate(records()):
                row = [*row[:5], long[k // 9 % 3] if k % 9 == 4 else row[5], *row[6:]]
                plain = k % 4 < 2 and not any(set(str(v)) & set('",\n') for v in row)
                file.write(",".join("" if v is None else str(v) if plain else '"' + str(v).replace('"', '""') + '"' for v in row) + "\n")
                if part and k % 5 == 0:
                    file.write(stray[k // 5 % len(stray)] + "\n")
    schema = StructType(list(LEAD_SUBMISSIONS.fields)).add(BROKEN, "string")
    whole = spark.read.schema(schema).options(**CSV_FORM, header="true", multiLine="true", columnNameOfCorruptRecord=BROKEN,
                                              emptyValue="<empty>").csv(str(tmp_path)).replace("<empty>", "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(stretch))
    try:
        split = read_text_log(spark, str(tmp_path), "lead_submissions", "csv")
        assert split.select(F.spark_partition_id()).distinct().count() > 2
        found = spark_rows(split)[1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == spark_rows(whole)[1]
