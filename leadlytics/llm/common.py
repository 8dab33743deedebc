"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlytics.sources.sinks import stored


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of that column, which ``docs`` does not use.

    Ids may be missing or repeat; decisions about single rows are joined back
    by this number. The rows are written first, so it stays the same.
    """
    taken, name = {column.lower() for column in docs.columns}, "_row"
    while name in taken:
        name = f"_{name}"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)
