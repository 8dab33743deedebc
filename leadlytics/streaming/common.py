"""Shared pieces of the streaming jobs: versioned tables and query runs.

Nothing here overwrites or removes data. Every write goes to a fresh attempt
folder, and a small write-once marker records which attempt holds a
committed version or batch, so a retried micro-batch adds a new attempt
instead of replacing files, and readers only ever see committed attempts.
Each micro-batch reads state committed by earlier batch ids only, so a retry
recomputes exactly the same output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlytics.sources.sinks import committed, mark_committed, write_attempt


class VersionedTable:
    """A table rewritten as a new version per micro-batch, never in place.

    Version ``n`` is written under ``<root>/<name>/v=<n>/attempt=<id>``; the
    newest committed marker names the version readers use.
    """

    def __init__(self, root: str, name: str):
        self.path = f"{root.rstrip('/')}/{name}"
        self.markers = f"{self.path}/_committed"

    def read(self, spark: SparkSession, schema=None, before: int | None = None) -> DataFrame | None:
        """The newest committed version, or the newest below ``before``."""
        marks = committed(spark, self.markers, before)
        row = None if marks is None else marks.orderBy(F.col("key").desc(), F.col("path")).first()
        if row is None:
            return None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(row["path"])

    def write(self, df: DataFrame, version: int) -> None:
        path = write_attempt(df, f"{self.path}/v={int(version)}")
        mark_committed(df.sparkSession, self.markers, version, path)


class AppendTable:
    """An append-only table fed by micro-batches; one committed attempt per batch id is read."""

    def __init__(self, root: str, name: str):
        self.path = f"{root.rstrip('/')}/{name}"
        self.markers = f"{self.path}/_committed"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit the rows of one batch; returns them as stored."""
        path = write_attempt(df, f"{self.path}/batch={int(batch_id)}")
        mark_committed(df.sparkSession, self.markers, batch_id, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def read(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        """Rows of all committed batches, or of those below ``before``."""
        marks = committed(spark, self.markers, before)
        # One attempt per batch id; the list has one entry per micro-batch.
        paths = [] if marks is None else [
            r["path"] for r in marks.groupBy("key").agg(F.min("path").alias("path")).collect()]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

    def append_unseen(self, rows: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Append rows, one per ``key``, that no earlier batch has stored for the same ``day``.

        A re-delivered row has the same day as the first one, so only the
        stored days that this batch touches are compared, however old they are.
        Files are sorted by day, which lets a scan skip the row groups of other days.
        Returns the appended rows.
        """
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        touched = F.col("day").isin([d for d in days if d is not None])
        touched = (touched | F.col("day").isNull()) if None in days else touched
        stored = self.read(rows.sparkSession, rows.schema, before=batch_id).where(touched).select(key)
        unseen = rows.dropDuplicates([key]).join(stored, key, "left_anti").select(*rows.columns)
        return self.append(unseen.sortWithinPartitions("day"), batch_id)


def run_to_end(queries: Iterable[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries and surface the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def envelope(streams: dict[str, DataFrame], columns: dict[str, str]) -> DataFrame:
    """Union several streams into one with a ``kind`` tag and the union of columns."""
    parts = []
    for kind, df in streams.items():
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        parts.append(df.select(F.lit(kind).alias("kind"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_writer(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that caches the micro-batch while it is used several times."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return handle
