"""Table audits: shapes, key multiplicity, duplicates, coverage and labelled-table checks.

They answer the questions an operator asks after a load: did the window land,
did a rerun add anything, are there exact duplicates, is an event stored under
more than one session id. Every audit is one or two hash aggregates with a
map-side phase; global totals are single numbers computed by Spark.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import epoch_micros, event_date
from sessionflow.model import BRONZE, GOLD, LAYERS, NATURAL_KEY, SILVER
from sessionflow.operators import dedupe
from sessionflow.sources.tables import (
    BATCH_FILES,
    SESSION_EVENTS,
    USAGE_EVENTS,
    load,
    read_table,
)


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table name, its row count and its column count."""
    return _count_rows(df).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the delivered, manifest and labelled tables."""
    parts = [shape(load(spark, data_dir, n), n) for n in (USAGE_EVENTS, BATCH_FILES, SESSION_EVENTS)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per natural key of the delivered events, NULL parts grouping together."""
    return dedupe.key_multiplicity(load(spark, data_dir, USAGE_EVENTS))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys held by two or more delivered rows, with their distinct deliveries."""
    return dedupe.duplicate_keys(load(spark, data_dir, USAGE_EVENTS))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event dates present in the deliveries (NULL for rows without a time), with rows."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    return usage.groupBy(event_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(df: DataFrame, name: str, of_events: bool = False) -> DataFrame:
    """Row count against whole-row distinct count (NULLs equal), for one table.

    One pass: group by every column counting copies, then add the copies up. A
    large table ``of_events``, with the account first, is dealt out by event day before that.
    """
    rows, columns = dedupe.gathered_by_day(df, df.columns) if of_events else (df, df.columns)
    per_row = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_sf_n"))
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_sf_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct rows of the delivered and the labelled tables."""
    return distinct_rows(load(spark, data_dir, USAGE_EVENTS), USAGE_EVENTS, of_events=True).unionByName(
        distinct_rows(load(spark, data_dir, SESSION_EVENTS), SESSION_EVENTS, of_events=True)
    )


def session_count(labelled: DataFrame, id_col: str = "session_id") -> DataFrame:
    """Distinct session ids and rows of a labelled table."""
    return labelled.agg(
        F.count_distinct(id_col).alias("sessions"), F.count(F.lit(1)).alias("rows")
    )


def distinct_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of session ids in the labelled table, and its rows."""
    return session_count(load(spark, data_dir, SESSION_EVENTS))


def key_count(labelled: DataFrame, id_col: str = "session_id") -> DataFrame:
    """Rows, distinct natural keys, and keys stored under two or more session ids."""
    per_key = labelled.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("ids")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("ids") >= 2, True)).alias("keys_with_several_ids"),
    )


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows against distinct keys; reveals events stored under several ids."""
    return key_count(load(spark, data_dir, SESSION_EVENTS))


def kind_mix(usage: DataFrame) -> DataFrame:
    """Rows and distinct keys per (event date, product, kind), text kept exactly."""
    d = event_date("timestamp").alias("date")
    per_key = usage.groupBy(d, "product_code", "event_id", "user_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_key.groupBy("date", "product_code", "event_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_events")
    )


def event_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event kinds per product and event date, system and unknown kinds included."""
    return kind_mix(load(spark, data_dir, USAGE_EVENTS))


def activity_share(usage: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Users sending at least ``threshold`` of all rows (NULL user is one group).

    The total is one number that Spark computes first; per-user counts are a
    partially aggregated group-by, so a heavy account costs nothing extra.
    """
    total = usage.agg(F.count(F.lit(1))).first()[0]
    per_user = usage.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_code").alias("products")
    )
    share = F.col("rows") / F.lit(float(max(total, 1)))
    return per_user.select("user_id", "rows", share.alias("share"), "products").where(
        F.col("share") >= F.lit(threshold)
    )


def user_activity_share(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Accounts with an outsized share of all raw events, such as automated clients."""
    return activity_share(load(spark, data_dir, USAGE_EVENTS), threshold)


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered again in later deliveries, with first and last delivery."""
    return dedupe.redeliveries(load(spark, data_dir, USAGE_EVENTS))


def rows_on_dates(labelled: DataFrame, dates, id_col: str = "session_id") -> DataFrame:
    """Labelled rows on the given dates, without their session id.

    ``dates`` is a list of days (a literal ``IN`` that prunes ``date``
    partitions) or a one-column DataFrame of dates, joined as a left semi join
    after removing duplicate days.
    """
    if isinstance(dates, DataFrame):
        days = dates.select(F.col(dates.columns[0]).alias("date")).distinct()
        out = labelled.join(days, "date", "left_semi")
    else:
        out = labelled.where(F.col("date").isin(*list(dates)))
    return out.drop(id_col)


def legacy_rows_on_dates(spark: SparkSession, data_dir: str, start="2025-06-20", end="2025-06-28") -> DataFrame:
    """Labelled rows of a date range, without session id, ready for relabelling.

    The default range ends with the last day that the older loader labelled.
    """
    labelled = load(spark, data_dir, SESSION_EVENTS)
    if isinstance(start, str):
        start = _dt.date.fromisoformat(start)
    if isinstance(end, str):
        end = _dt.date.fromisoformat(end)
    n = (end - start).days
    return rows_on_dates(labelled, [start + _dt.timedelta(days=i) for i in range(n + 1)])


TABLE_SHAPE_SQL = """
SELECT 'usage_events' AS table_name, count(*) AS rows, 6 AS columns FROM usage_events
UNION ALL SELECT 'batch_files', count(*), 4 FROM batch_files
UNION ALL SELECT 'session_events', count(*), 9 FROM session_events
"""

KEY_MULTIPLICITY_SQL = """
SELECT user_id, event_id, timestamp, product_code, count(*) AS n
FROM usage_events GROUP BY ALL
"""

DUPLICATE_KEYS_SQL = """
SELECT user_id, event_id, timestamp, product_code, count(*) AS n,
       count(DISTINCT batch_date) AS deliveries
FROM usage_events GROUP BY ALL HAVING count(*) > 1
"""

DATE_COVERAGE_SQL = """
SELECT CAST(timestamp AS DATE) AS date, count(*) AS rows FROM usage_events GROUP BY 1
"""

DISTINCT_ROW_COUNT_SQL = """
SELECT 'usage_events' AS table_name, (SELECT count(*) FROM usage_events) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_events)) AS distinct_rows
UNION ALL
SELECT 'session_events', (SELECT count(*) FROM session_events),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM session_events))
"""

DISTINCT_SESSION_COUNT_SQL = """
SELECT count(DISTINCT session_id) AS sessions, count(*) AS rows FROM session_events
"""

DISTINCT_KEY_COUNT_SQL = """
WITH k AS (
  SELECT user_id, event_id, timestamp, product_code, count(*) AS n,
         count(DISTINCT session_id) AS ids
  FROM session_events GROUP BY ALL)
SELECT sum(n) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE ids >= 2) AS keys_with_several_ids FROM k
"""

EVENT_KIND_MIX_SQL = """
WITH k AS (
  SELECT CAST(timestamp AS DATE) AS date, product_code, event_id, user_id, timestamp, count(*) AS n
  FROM usage_events GROUP BY ALL)
SELECT date, product_code, event_id, sum(n) AS rows, count(*) AS distinct_events
FROM k GROUP BY ALL
"""

USER_ACTIVITY_SHARE_SQL = """
WITH u AS (
  SELECT user_id, count(*) AS rows, count(DISTINCT product_code) AS products
  FROM usage_events GROUP BY user_id)
SELECT user_id, rows, rows / (SELECT count(*) FROM usage_events) AS share, products
FROM u WHERE rows / (SELECT count(*) FROM usage_events) >= 0.01
"""

REDELIVERED_EVENTS_SQL = """
SELECT user_id, event_id, timestamp, product_code, min(batch_date) AS first_delivery,
       max(batch_date) AS last_delivery, count(DISTINCT batch_date) AS deliveries, count(*) AS rows
FROM usage_events GROUP BY ALL HAVING count(DISTINCT batch_date) >= 2
"""

LEGACY_ROWS_ON_DATES_SQL = """
SELECT user_id, event_id, timestamp, product_code, date, _source_file, _ingest_ts, _ingest_date
FROM session_events
WHERE date BETWEEN DATE '2025-06-20' AND DATE '2025-06-28'
"""


def deliveries_per_session(labelled: DataFrame, id_col: str = "session_id") -> DataFrame:
    """Distinct ingest days per session, most first; above 1 means several deliveries fed it.

    The column keeps its established name ``num_of_source_files`` although it
    counts ingest days, not files. NULL session ids form their own group.
    """
    return (
        labelled.groupBy(id_col)
        .agg(F.count_distinct("_ingest_date").alias("num_of_source_files"))
        .orderBy(F.col("num_of_source_files").desc(), F.col(id_col))
    )


def session_rows(labelled: DataFrame, session_id: str, id_col: str = "session_id") -> DataFrame:
    """All events of one session."""
    return labelled.where(F.col(id_col) == F.lit(session_id))


def stored_deliveries_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days that fed each stored session, most first."""
    return deliveries_per_session(load(spark, data_dir, SESSION_EVENTS))


def events_of_session(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    """All stored events of one session; without an id, of the one that most deliveries fed."""
    labelled = load(spark, data_dir, SESSION_EVENTS)
    if session_id is None:
        top = deliveries_per_session(labelled).first()
        session_id = top["session_id"] if top else ""
    return session_rows(labelled, session_id)


def with_epoch_micros(df: DataFrame, ts: str = "timestamp", out: str = "timestamp_long") -> DataFrame:
    """Add the raw event time as epoch microseconds."""
    return df.withColumn(out, epoch_micros(ts))


def _fold(parts: list[DataFrame], cols: list[str]) -> DataFrame:
    """Stack one-row aggregates that each fill some of ``cols`` and fold them into one row."""
    stacked = None
    for p in parts:
        filled = p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast("long").alias(c) for c in cols])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def layer_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per layer table: rows, columns, distinct rows, distinct keys, sessions and keys with several ids.

    The checks an operator runs after the daily jobs: a rerun must not add
    rows (rows against distinct keys), silver must hold no exact duplicates,
    and gold should store each event under one session id. Sessions and
    several-id keys are filled for gold only.
    """
    cols = ["rows", "distinct_rows", "distinct_keys", "sessions", "keys_with_several_ids"]
    out = None
    for spec in (BRONZE, SILVER, GOLD):
        t = read_table(spark, spec, warehouse)
        # Equal rows have equal keys: both are counted where one shuffle has put them.
        rows, key = dedupe.gathered_by_day(t)
        ids = [F.min("session_id").alias("_sf_id"), F.max("session_id").alias("_sf_other")] if spec is GOLD else []
        rest = [c for c in t.columns if c not in NATURAL_KEY]
        per_row = rows.groupBy(*key, *rest).agg(F.count(F.lit(1)).alias("_sf_n"))
        per_key = per_row.groupBy(*key).agg(F.sum("_sf_n").alias("_sf_n"), F.count(F.lit(1)).alias("_sf_rows"), *ids)
        several = F.count(F.when(F.col("_sf_id") < F.col("_sf_other"), True)) if ids else F.lit(None).cast("long")
        parts = [
            per_key.agg(
                F.sum("_sf_n").alias("rows"),
                F.sum("_sf_rows").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                several.alias("keys_with_several_ids"),
            )
        ]
        if spec is GOLD:
            parts.append(session_count(t).select("sessions"))
        row = _fold(parts, cols).select(
            F.lit(spec.name).alias("layer"),
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
            F.lit(len(t.columns)).cast("int").alias("columns"),
            F.coalesce(F.col("distinct_rows"), F.lit(0)).alias("distinct_rows"),
            F.coalesce(F.col("distinct_keys"), F.lit(0)).alias("distinct_keys"),
            "sessions",
            "keys_with_several_ids",
        )
        out = row if out is None else out.unionByName(row)
    return out


def catalog_columns(spark: SparkSession, database: str = "events_db") -> DataFrame:
    """Per column of the layer tables in the catalog: its type, whether it partitions the table, and how many rows fill it."""
    out = None
    for layer in LAYERS:
        name = f"events_{layer}"
        table = spark.table(f"{database}.{name}")
        partitions = {c.name for c in spark.catalog.listColumns(f"{database}.{name}") if c.isPartition}
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.name in partitions).alias("partition"),
                F.count(f.name).alias("filled"),
            )
            for f in table.schema.fields
        ]
        part = table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        out = part if out is None else out.unionByName(part)
    return out
