"""Layer tables as partitioned Parquet folders, plus the event tables of a data folder.

Paths are the source of truth. There is no transaction log: each table has one
writer, and a failed job leaves no committed files (the Parquet committer only
publishes a job's files when the whole job succeeds), so rerunning recovers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.model import LAYERS, SESSION_KEYS, TableSpec

# Tables a data folder provides, each as ``<name>.parquet``.
USAGE_EVENTS = "usage_events"
BATCH_FILES = "batch_files"
SESSION_EVENTS = "session_events"
SHARED_EVENTS = "events"

USAGE_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
    ]
)
BATCH_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)
SESSION_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingest_ts", T.TimestampType()),
        T.StructField("_ingest_date", T.StringType()),
    ]
)
_KNOWN = {USAGE_EVENTS: USAGE_EVENTS_SCHEMA, BATCH_FILES: BATCH_FILES_SCHEMA}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema when one is known.

    The older labelled table is read by the position of its columns, since its
    writer had another name for the session id.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name == SESSION_EVENTS:
        table = spark.read.parquet(path)
        found, wanted = ([f.dataType for f in s.fields] for s in (table.schema, SESSION_EVENTS_SCHEMA))
        if found != wanted:
            raise ValueError(f"{path} has columns of types {found}, not {wanted}")
        return table.toDF(*SESSION_EVENTS_SCHEMA.fieldNames())
    reader = spark.read
    if name in _KNOWN:
        reader = reader.schema(_KNOWN[name])
    return reader.parquet(path)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def ensure_table(spark: SparkSession, spec: TableSpec, warehouse: str) -> str:
    """Create the table folder if it is missing, so that reads of an empty table work.

    Existing data is never touched: an existing folder is left alone, and a
    missing one gets an ``append`` of zero rows.
    """
    path = spec.path(warehouse)
    try:
        spark.read.schema(_nullable(spec.schema)).parquet(path)
        return path
    except AnalysisException:
        pass
    spark.createDataFrame([], _nullable(spec.schema)).write.mode("append").partitionBy(
        spec.partition_by
    ).parquet(path)
    return path


def register_tables(
    spark: SparkSession, warehouse: str, database: str = "events_db", location: str | None = None
) -> None:
    """Expose the layer tables in the session catalog as ``<database>.events_<layer>``.

    The database is created if missing, at ``location`` when one is given.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for spec in LAYERS.values():
        ensure_table(spark, spec, warehouse)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.events_{spec.name} ({cols}) USING parquet "
            f"PARTITIONED BY ({spec.partition_by}) LOCATION '{spec.path(warehouse)}'"
        )
        spark.catalog.recoverPartitions(f"{database}.events_{spec.name}")


def read_table(spark: SparkSession, spec: TableSpec, warehouse: str) -> DataFrame:
    """Read a layer table with its schema; filters on the partition column prune folders.

    A table that has never been written reads as empty; its first append or
    overwrite creates the folder.
    """
    schema = _nullable(spec.schema)
    try:
        return spark.read.schema(schema).parquet(spec.path(warehouse))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        # Spark only knows that a table is empty, and leaves out joins with it, if nothing is taken from it.
        return spark.createDataFrame([], schema).limit(0)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Align columns by name, cast to the table types and fail on NULL in a NOT NULL column."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(
                c.isNull(), F.raise_error(F.lit(f"{spec.name}: NULL in NOT NULL column {f.name}"))
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _laid_out(df: DataFrame, spec: TableSpec, gather: bool = True) -> DataFrameWriter:
    """A writer of rows in the layout of a layer table.

    ``rebalance`` on the partition column groups rows of one partition into
    few files while letting adaptive execution split a partition that is too
    large for one task. Rows are sorted by event day within each task, so
    Parquet row-group statistics let later event-date filters skip row groups
    (bronze is partitioned by arrival day, not event day), and by account within
    a day: the long ids then repeat from row to row, which keeps the files and
    every later shuffle of their rows small. User ids are random text, which zstd
    packs into about half the space that Parquet's usual compression takes.
    """
    order = dict.fromkeys([spec.partition_by, "date", *SESSION_KEYS, "timestamp"])
    rows = conform(df, spec)
    if gather:
        rows = rows.hint("rebalance", spec.partition_by)
    return rows.sortWithinPartitions(*order).write.option("compression", "zstd").partitionBy(spec.partition_by)


def append(df: DataFrame, spec: TableSpec, warehouse: str, gather: bool = True) -> None:
    """Append rows to a layer table, one set of files per partition value.

    Rows that all belong to one partition, or already lie together by partition,
    need no ``gather``: each task then writes what it has, without a shuffle.
    """
    _laid_out(df, spec, gather).mode("append").parquet(spec.path(warehouse))


def overwrite_partitions(df: DataFrame, spec: TableSpec, warehouse: str, gather: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; all other partitions stay.

    ``gather`` is as for :func:`append`.

    The dynamic mode is set on the writer, never on the session: a static
    overwrite would wipe the whole table.
    """
    writer = _laid_out(df, spec, gather).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(spec.path(warehouse))


def delete_rows(spark: SparkSession, spec: TableSpec, warehouse: str, condition: Column) -> list:
    """Delete the rows that meet ``condition``; returns the partitions that had any.

    Only those partitions are read whole and written anew, so no file keeps a
    deleted row. A row for which the condition is NULL stays.
    """
    table, part = read_table(spark, spec, warehouse), F.col(spec.partition_by)
    gone = F.coalesce(condition, F.lit(False))
    # One row per partition at most.
    values = [r[0] for r in table.where(gone).select(part).distinct().collect()]
    if not values:
        return []
    touched = part.isin([v for v in values if v is not None])
    kept = table.where(touched | part.isNull() if None in values else touched).where(~gone)
    filled = {r[0] for r in kept.select(part).distinct().collect()}
    overwrite_partitions(kept, spec, warehouse)
    # Spark replaces no partition that has no rows left, so these get a file without rows.
    rest = _nullable(T.StructType([f for f in spec.schema.fields if f.name != spec.partition_by]))
    for value in set(values) - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        empty = spark.createDataFrame([], rest)
        empty.write.mode("overwrite").parquet(f"{spec.path(warehouse)}/{spec.partition_by}={name}")
    return values
