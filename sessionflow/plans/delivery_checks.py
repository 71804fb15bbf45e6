"""Checks on raw deliveries before they are loaded.

Lateness profiles, the lateness horizon, value rules and quarantine, manifest
reconciliation and per-day readiness. They read the delivered events as one
table with ``batch_date`` (delivery day) and ``file_name`` per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import VALUE_RULES, event_date
from sessionflow.model import LATENESS_DAYS, USER_ACTION_KINDS, parse_date
from sessionflow.operators.dedupe import first_delivery_per_key
from sessionflow.operators.filters import (
    filter_lateness,
    filter_user_actions,
    with_event_date,
)
from sessionflow.sources.tables import BATCH_FILES, USAGE_EVENTS, load
from sessionflow.sources.workspace import new_work_dir


def first_delivery_day(usage: DataFrame):
    """The earliest delivery day in the table (one number computed by Spark)."""
    return usage.agg(F.min("batch_date")).first()[0]


def lateness_horizon(spark: SparkSession, data_dir: str, days: int = LATENESS_DAYS) -> DataFrame:
    """Delivered rows dated within ``days`` before their own delivery day, copies kept."""
    return filter_lateness(with_event_date(load(spark, data_dir, USAGE_EVENTS)), days=days)


def user_actions(spark: SparkSession, data_dir: str, kinds=USER_ACTION_KINDS) -> DataFrame:
    """Delivered rows whose kind is exactly a user-action kind, copies kept."""
    return filter_user_actions(load(spark, data_dir, USAGE_EVENTS), kinds)


def distinct_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User actions reduced to one row per key with the earliest delivery's lineage."""
    return first_delivery_per_key(filter_user_actions(load(spark, data_dir, USAGE_EVENTS)))


def dates_touched(usage: DataFrame, as_of, days: int = LATENESS_DAYS) -> DataFrame:
    """Distinct event dates of one delivery's accepted user actions."""
    day = parse_date(as_of)
    rows = filter_user_actions(usage.where(F.col("batch_date") == F.lit(day)))
    rows = with_event_date(rows).where(F.col("date").between(F.date_sub(F.lit(day), days), F.lit(day)))
    return rows.select("date").distinct()


def affected_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Event dates whose sessions a delivery can change; defaults to the first delivery."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    return dates_touched(usage, as_of if as_of is not None else first_delivery_day(usage))


def fate(lateness_days, horizon: int = LATENESS_DAYS):
    return (
        F.when(lateness_days.isNull(), F.lit("no_time"))
        .when(lateness_days < 0, F.lit("future"))
        .when(lateness_days <= horizon, F.lit("accepted"))
        .otherwise(F.lit("too_old"))
    )


def lateness_profile(spark: SparkSession, data_dir: str, horizon: int = LATENESS_DAYS) -> DataFrame:
    """Rows per delivery day and days of lateness, with their fate under the horizon."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    late = F.datediff(F.col("batch_date"), event_date("timestamp")).cast("int")
    per = usage.groupBy("batch_date", late.alias("lateness_days")).agg(F.count(F.lit(1)).alias("rows"))
    return per.select("batch_date", "lateness_days", fate(F.col("lateness_days"), horizon).alias("fate"), "rows")


def reconcile(manifest: DataFrame, usage: DataFrame) -> DataFrame:
    """Per file: announced against arrived rows, with a status.

    Status rules, first match wins: ``unannounced`` (not in the manifest),
    ``missing`` (announced, no rows), ``unknown_count`` (announced count NULL),
    ``mismatch`` (counts differ), else ``ok``. Both sides are one row per file
    before the full outer join, so the join never sees event-level rows.
    """
    arrived = usage.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("arrived_rows"), F.min("batch_date").alias("_sf_rows_day")
    )
    m = manifest.select(
        "file_name",
        F.col("batch_date").alias("_sf_manifest_day"),
        "arrived_at",
        F.col("declared_rows").cast("long").alias("declared_rows"),
        F.lit(True).alias("_sf_announced"),
    )
    j = m.join(arrived, "file_name", "full_outer")
    arrived_rows = F.coalesce(F.col("arrived_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_sf_announced").isNull(), F.lit("unannounced"))
        .when(arrived_rows == 0, F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown_count"))
        .when(F.col("declared_rows") != arrived_rows, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "file_name",
        F.coalesce(F.col("_sf_manifest_day"), F.col("_sf_rows_day")).alias("batch_date"),
        "declared_rows",
        arrived_rows.alias("arrived_rows"),
        status.alias("status"),
        "arrived_at",
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced files and row counts against what actually arrived."""
    return reconcile(load(spark, data_dir, BATCH_FILES), load(spark, data_dir, USAGE_EVENTS)).drop(
        "arrived_at"
    )


def readiness(reconciled: DataFrame) -> DataFrame:
    """Per delivery day: files announced and arrived, last arrival, and whether all are ok."""
    return reconciled.groupBy("batch_date").agg(
        F.count(F.when(F.col("status") != "unannounced", True)).alias("files_announced"),
        F.count(F.when(F.col("arrived_rows") > 0, True)).alias("files_arrived"),
        F.max("arrived_at").alias("last_arrival"),
        F.bool_and(F.col("status") == "ok").alias("ready"),
    )


def delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivery day's announced files all arrived complete."""
    return readiness(reconcile(load(spark, data_dir, BATCH_FILES), load(spark, data_dir, USAGE_EVENTS)))


def invalid_values(usage: DataFrame) -> DataFrame:
    """Rows per (delivery day, rule) breaking each value rule; one aggregate, then unpivot."""
    counts = usage.groupBy("batch_date").agg(
        *[F.count(F.when(rule(), True)).alias(name) for name, rule in VALUE_RULES]
    )
    long = counts.unpivot("batch_date", [n for n, _ in VALUE_RULES], "rule", "rows")
    return long.where(F.col("rows") > 0)


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery day breaking each value rule of the source schema."""
    return invalid_values(load(spark, data_dir, USAGE_EVENTS))


def classify(usage: DataFrame) -> DataFrame:
    """Every row with ``status`` valid or quarantined and ``reason`` the first rule broken."""
    reason = None
    for name, rule in VALUE_RULES:
        reason = (F.when if reason is None else reason.when)(rule(), F.lit(name))
    return usage.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    ).select(*usage.columns, "status", "reason")


def write_quarantine(classified: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid and quarantined rows in one pass; returns the two table folders.

    The output is partitioned by ``status`` and then ``batch_date``, so
    ``<out>/status=valid`` and ``<out>/status=quarantined`` are two separate
    tables, each partitioned by delivery day.
    """
    (
        classified.hint("rebalance", "status", "batch_date")
        .write.mode("errorifexists")
        .partitionBy("status", "batch_date")
        .parquet(out_dir)
    )
    return f"{out_dir}/status=valid", f"{out_dir}/status=quarantined"


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw rows into loadable and quarantined tables; returns both read back."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    write_quarantine(classify(usage), out_dir)
    back = spark.read.parquet(out_dir)
    return back.select(*usage.columns, "status", "reason")


LATENESS_HORIZON_SQL = """
SELECT user_id, event_id, timestamp, product_code, batch_date, file_name,
       CAST(timestamp AS DATE) AS date
FROM usage_events
WHERE CAST(timestamp AS DATE) BETWEEN batch_date - INTERVAL 5 DAY AND batch_date
"""

USER_ACTIONS_SQL = """
SELECT user_id, event_id, timestamp, product_code, batch_date, file_name
FROM usage_events WHERE event_id IN ('a', 'b', 'c')
"""

DISTINCT_ACTIONS_SQL = """
SELECT user_id, event_id, timestamp, product_code,
       min(batch_date) AS first_batch_date,
       min(file_name) FILTER (WHERE batch_date = first_day) AS first_file,
       count(*) AS copies
FROM (SELECT *, min(batch_date) OVER (PARTITION BY user_id, event_id, timestamp, product_code) AS first_day
      FROM usage_events WHERE event_id IN ('a', 'b', 'c'))
GROUP BY user_id, event_id, timestamp, product_code
"""

AFFECTED_DATES_SQL = """
SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM usage_events
WHERE batch_date = (SELECT min(batch_date) FROM usage_events)
  AND event_id IN ('a', 'b', 'c')
  AND CAST(timestamp AS DATE) BETWEEN batch_date - INTERVAL 5 DAY AND batch_date
"""

LATENESS_PROFILE_SQL = """
SELECT batch_date, CAST(batch_date - CAST(timestamp AS DATE) AS INTEGER) AS lateness_days,
       CASE WHEN timestamp IS NULL THEN 'no_time'
            WHEN batch_date - CAST(timestamp AS DATE) < 0 THEN 'future'
            WHEN batch_date - CAST(timestamp AS DATE) <= 5 THEN 'accepted'
            ELSE 'too_old' END AS fate,
       count(*) AS rows
FROM usage_events GROUP BY ALL
"""

MANIFEST_RECONCILIATION_SQL = """
WITH a AS (SELECT file_name, count(*) AS n, min(batch_date) AS d FROM usage_events GROUP BY 1)
SELECT coalesce(m.file_name, a.file_name) AS file_name,
       coalesce(m.batch_date, a.d) AS batch_date,
       m.declared_rows,
       coalesce(a.n, 0) AS arrived_rows,
       CASE WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN a.n IS NULL THEN 'missing'
            WHEN m.declared_rows IS NULL THEN 'unknown_count'
            WHEN m.declared_rows <> a.n THEN 'mismatch'
            ELSE 'ok' END AS status
FROM batch_files m FULL OUTER JOIN a ON m.file_name = a.file_name
"""

DELIVERY_READINESS_SQL = """
WITH a AS (SELECT file_name, count(*) AS n, min(batch_date) AS d FROM usage_events GROUP BY 1),
r AS (
SELECT coalesce(m.batch_date, a.d) AS batch_date, m.file_name AS announced, a.n, m.arrived_at,
       CASE WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN a.n IS NULL THEN 'missing'
            WHEN m.declared_rows IS NULL THEN 'unknown_count'
            WHEN m.declared_rows <> a.n THEN 'mismatch'
            ELSE 'ok' END AS status
FROM batch_files m FULL OUTER JOIN a ON m.file_name = a.file_name)
SELECT batch_date, count(announced) AS files_announced, count(n) AS files_arrived,
       max(arrived_at) AS last_arrival, bool_and(status = 'ok') AS ready
FROM r GROUP BY 1
"""

INVALID_VALUE_REPORT_SQL = """
SELECT batch_date, rule, rows FROM (
  SELECT batch_date,
    count(*) FILTER (WHERE timestamp IS NULL) AS no_time,
    count(*) FILTER (WHERE user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-f]{64}')) AS bad_user,
    count(*) FILTER (WHERE event_id IS NULL OR event_id NOT IN ('a','b','c','d','e','f')) AS bad_kind,
    count(*) FILTER (WHERE product_code IS NULL OR product_code NOT IN ('VS','IJ','PC')) AS bad_product
  FROM usage_events GROUP BY 1)
UNPIVOT (rows FOR rule IN (no_time, bad_user, bad_kind, bad_product))
WHERE rows > 0
"""

QUARANTINE_INVALID_ROWS_SQL = """
SELECT user_id, event_id, timestamp, product_code, batch_date, file_name,
       CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM (
  SELECT *, CASE
    WHEN timestamp IS NULL THEN 'no_time'
    WHEN user_id IS NULL OR NOT regexp_full_match(user_id, '[0-9a-f]{64}') THEN 'bad_user'
    WHEN event_id IS NULL OR event_id NOT IN ('a','b','c','d','e','f') THEN 'bad_kind'
    WHEN product_code IS NULL OR product_code NOT IN ('VS','IJ','PC') THEN 'bad_product'
  END AS reason FROM usage_events)
"""
