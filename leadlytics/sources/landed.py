"""Reading landed logs and reference tables.

A landed location is a folder holding one Parquet dataset per log, named after
the log (``<root>/hit_beacons.parquet`` and so on). Each dataset may be a single
file or a folder of part files, possibly partitioned by stored day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlytics.sources.csv_text import csv_records
from leadlytics.sources.schemas import LEDGER_SCHEMAS, LOG_SCHEMAS, REFERENCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed log, ledger or reference table with its explicit schema."""
    schema = (LOG_SCHEMAS | LEDGER_SCHEMAS | REFERENCE_SCHEMAS).get(name)
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_beacons(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Scan one of the eight landed beacon logs (not a reference table)."""
    if kind not in LOG_SCHEMAS:
        raise KeyError(f"{kind!r} is not a beacon log; logs are {sorted(LOG_SCHEMAS)}")
    return read_table(spark, root, kind)


#: How senders write text: times in this form; CSV with a header, quotes doubled inside quotes, an empty text as ``""`` and NULL as nothing.
TEXT_TIMES = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_FORM = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": TEXT_TIMES}
#: Stands for a quoted empty text while a CSV is read, which would else be taken for NULL.
_EMPTY = "\x00empty\x00"
BROKEN = "_broken_record"


def read_text_log(spark: SparkSession, path: str, name: str, form: str) -> DataFrame:
    """Scan a log that landed as JSON lines (``json``) or CSV with a header (``csv``), in the log's own columns and types.

    A record that does not parse, or holds a value of another type, has its
    text in the column ``_broken_record``, which is NULL for all others. Store the
    rows before counting or filtering them: a value that a query does not need
    is not parsed. Texts in CSV may hold line breaks; large files are still read by many tasks.
    """
    schema = (LOG_SCHEMAS | LEDGER_SCHEMAS)[name]
    columns = StructType(list(schema.fields)).add(BROKEN, "string")
    marked = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    if form == "json":
        return spark.read.schema(columns).options(**marked, timestampNTZFormat=TEXT_TIMES).json(path)
    row = F.from_csv("record", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns),
                     CSV_FORM | marked | {"multiLine": "true", "emptyValue": _EMPTY})
    rows = csv_records(spark, path).select(row.alias("row")).select("row.*")
    return rows.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType.typeName() == "string" else f.name for f in rows.schema])


def read_log_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a landed log as a file stream with its explicit schema.

    The path is given as a glob so the same call follows a log landed as one
    file or as a folder that keeps receiving part files.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name) + "*")
