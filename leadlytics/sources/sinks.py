"""Report and table sinks.

Downloads are tab-separated text with display headers (what spreadsheet users
open); list and path reports are JSON rows; fact tables are appended as
Parquet partitioned by stored day. Upserts never write over their input: the
merged result goes to a new table version.

No sink overwrites or removes anything: a target that already exists is an
error, and resumable writers put each attempt in its own folder and record
the committed one with a write-once marker.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlytics.session import new_run_folder

MARKER_SCHEMA = "key long, path string"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Cuts the lineage at a table that every executor can read, so a lost
    executor never forces earlier steps to run again.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_attempt(df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    """Write ``df`` to a new attempt folder under ``folder``; returns its path."""
    path = f"{folder}/attempt={uuid.uuid4().hex[:16]}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return path


def mark_committed(spark: SparkSession, markers: str, key: int, path: str) -> None:
    """Record that ``path`` holds the committed data for ``key`` (write-once)."""
    spark.createDataFrame([(int(key), path)], MARKER_SCHEMA).coalesce(1).write.json(
        f"{markers}/key={int(key)}-{uuid.uuid4().hex[:8]}")


def committed(spark: SparkSession, markers: str, before: int | None = None) -> DataFrame | None:
    """Committed (key, path) markers, optionally only keys below ``before``; None before the first commit.

    Only a missing folder means that nothing was committed; any other failure is raised.
    """
    try:
        marks = spark.read.schema(MARKER_SCHEMA).json(f"{markers}/*")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks if before is None else marks.where(F.col("key") < before)


def write_report(df: DataFrame, path: str, headers: Mapping[str, str] | None = None, sep: str = "\t") -> None:
    """Tabular download: one delimited text file set with display headers."""
    cols = [F.col(c).alias(headers.get(c, c)) if headers else F.col(c) for c in df.columns]
    flat = df.select(*cols)
    for field in flat.schema.fields:
        if field.dataType.typeName() == "array":
            flat = flat.withColumn(field.name, F.array_join(F.col(f"`{field.name}`"), ", "))
    flat.write.option("header", True).option("sep", sep).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Result rows as JSON lines."""
    df.write.json(path)


def append_by_day(df: DataFrame, path: str, ts_col: str, day_col: str = "day") -> None:
    """Append fact rows partitioned by their stored day."""
    df.withColumn(day_col, F.to_date(ts_col)).write.mode("append").partitionBy(day_col).parquet(path)


def upsert(current: DataFrame | None, changes: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Insert-or-replace by key; the row with the highest ``order`` wins.

    Returns the merged rows for the caller to write to a new location.
    """
    merged = changes if current is None else current.unionByName(changes)
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return merged.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def current_rows(rows: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Of a table that only grows, the rows of the newest version that holds their key."""
    newest = F.max(version).over(Window.partitionBy(*([key] if isinstance(key, str) else key)))
    return rows.withColumn("_newest", newest).where(F.col(version) == F.col("_newest")).drop("_newest")
