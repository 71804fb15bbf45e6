"""Delivered event batches: dated folder scans, whole-folder scans and lineage.

A delivery for day ``D`` is the dataset ``<source_dir>/batch_<D>.parquet``, or the
folder ``batch_<D>`` with the delivered files. A delivered file may itself be a
folder of part files, as Spark writes a large one. Reads always pass the
declared schema, so nothing is inferred from file footers and an empty or
oddly written file cannot change a column's type.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from sessionflow.functions.columns import event_date
from sessionflow.model import SOURCE_SCHEMA, parse_date
from sessionflow.sources.tables import USAGE_EVENTS, load
from sessionflow.sources.workspace import new_work_dir

LINEAGE_FILE = "_source_file"
_DAY = r"batch_(\d{4}-\d{2}-\d{2})"


class MissingDeliveryError(FileNotFoundError):
    """A requested delivery day has no files."""


def delivery_path(source_dir: str, day) -> str:
    return f"{source_dir.rstrip('/')}/batch_{parse_date(day).isoformat()}"


def delivered_file() -> Column:
    """URI of the delivered file that a scanned row came from, without the part file inside it."""
    return F.regexp_replace(F.col("_metadata.file_path"), rf"(/{_DAY}/[^/]+)/.*$", "$1")


def delivery_day() -> Column:
    """The delivery day in the path of a scanned row's file."""
    return F.to_date(F.regexp_extract(F.col("_metadata.file_path"), _DAY, 1))


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(SOURCE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def read_source_files(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Scan one delivery (``as_of`` given) or every delivery folder (``as_of`` None).

    The folder scan looks into nested folders recursively; without that a
    parent of ``batch_<day>`` folders reads as empty. A requested day without
    files raises :class:`MissingDeliveryError`. Adds ``_source_file``, the URI
    of the file each row came from.
    """
    day = parse_date(as_of)
    path = delivery_path(source_dir, day) + "{,.parquet}" if day is not None else source_dir.rstrip("/")
    try:
        df = _scan(spark, path)
        # Only one delivery's files are listed; a folder may hold any number of them.
        files = df.inputFiles() if day is not None else []
    except AnalysisException as exc:
        if day is None:
            raise
        raise MissingDeliveryError(f"delivery {day} has no files at {path}") from exc
    if day is not None and not files:
        raise MissingDeliveryError(f"delivery {day} has no files at {path}")
    return df.withColumn(LINEAGE_FILE, delivered_file())


def ingest_time(as_of=None, now: _dt.datetime | None = None) -> Column:
    """``_ingest_ts``: midnight of ``as_of`` in the session zone, else the load instant."""
    day = parse_date(as_of)
    if day is not None:
        return F.lit(day).cast("timestamp")
    if now is not None:
        return F.lit(now).cast("timestamp")
    return F.current_timestamp()


def add_lineage(df: DataFrame, as_of=None, now: _dt.datetime | None = None) -> DataFrame:
    """Add ``date``, ``_ingest_ts`` and ``_ingest_date`` in the bronze column order."""
    day = parse_date(as_of)
    ts = ingest_time(day, now)
    ingest_day = F.lit(day) if day is not None else F.to_date(ts)
    return df.select(
        "user_id",
        "event_id",
        "timestamp",
        "product_code",
        event_date("timestamp").alias("date"),
        F.col(LINEAGE_FILE),
        ts.alias("_ingest_ts"),
        ingest_day.alias("_ingest_date"),
    )


def read_delivery(spark: SparkSession, source_dir: str, as_of, now=None) -> DataFrame:
    """Every row of one delivery with lineage, copies included and nothing filtered."""
    return add_lineage(read_source_files(spark, source_dir, as_of), as_of, now)


def read_deliveries(spark: SparkSession, source_dir: str, days: Iterable[_dt.date]) -> tuple[list[_dt.date], DataFrame | None]:
    """The rows of several deliveries as :func:`read_delivery` gives them, in one scan.

    In the order of days, it goes up to the first delivery without files;
    returns the days read and their rows, or None without any.
    """
    days = sorted(set(days))
    if not days:
        return [], None
    path = f"{source_dir.rstrip('/')}/batch_{{{','.join(day.isoformat() for day in days)}}}{{,.parquet}}"
    try:
        df = _scan(spark, path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return [], None
    found = {m[1] for m in (re.search(_DAY, file) for file in df.inputFiles()) if m}
    there = list(itertools.takewhile(lambda day: day.isoformat() in found, days))
    if len(there) < len(days):
        return read_deliveries(spark, source_dir, there)
    rows = df.select(
        *SOURCE_SCHEMA.fieldNames(),
        event_date("timestamp").alias("date"),
        delivered_file().alias(LINEAGE_FILE),
        delivery_day().cast("timestamp").alias("_ingest_ts"),
        delivery_day().alias("_ingest_date"),
    )
    return days, rows


def read_all_deliveries(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    """Every row of every delivery folder in one scan, stamped with the load instant."""
    return add_lineage(read_source_files(spark, source_dir, None), None, now)


def write_delivery(df: DataFrame, source_dir: str, as_of, mode: str = "errorifexists") -> str:
    """Write events as the delivery of day ``as_of``; returns the dataset written.

    Timestamps are stored as zone-less microseconds, the source format.
    """
    path = delivery_path(source_dir, as_of) + ".parquet"
    df.select(*[F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMA.fields]).write.mode(mode).parquet(
        path
    )
    return path


def write_deliveries(events: DataFrame, source_dir: str, day_col: str = "batch_date") -> None:
    """Write each delivery day of ``events`` as its own dataset; a day written again is replaced.

    The events are dealt out by day once, so that writing a day reads its own
    rows only. An event without a delivery day is an error.
    """
    spark = events.sparkSession
    dealt = new_work_dir(spark, "dealt-deliveries")
    events.hint("rebalance", day_col).write.partitionBy(day_col).parquet(dealt)
    by_day = spark.read.schema(events.schema).parquet(dealt)
    # A calendar-sized list.
    days = [r[0] for r in by_day.select(day_col).distinct().collect()]
    if None in days:
        raise ValueError(f"events without a {day_col} belong to no delivery")
    for day in days:
        write_delivery(by_day.where(F.col(day_col) == F.lit(day)), source_dir, day, mode="overwrite")


def written_deliveries(spark: SparkSession, data_dir: str, source_dir: str | None = None) -> DataFrame:
    """Write all delivered events as daily datasets and return those read back, with their day.

    They go to ``source_dir``, or else to a new scratch folder.
    """
    source_dir = source_dir or new_work_dir(spark, "deliveries")
    write_deliveries(load(spark, data_dir, USAGE_EVENTS), source_dir)
    return _scan(spark, source_dir).select(*SOURCE_SCHEMA.fieldNames(), delivery_day().alias("batch_date"))


WRITTEN_DELIVERIES_SQL = "SELECT user_id, event_id, timestamp, product_code, batch_date FROM usage_events"
