"""Session analytics over all deliveries.

Sessions here are those of a full recomputation: every distinct key of the
user actions (kinds a, b, c) across all deliveries, labelled with a 300-second
gap on whole seconds. Rows whose user, product or time is NULL have no session
id and are left out of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.model import NATURAL_KEY, SESSION_GAP_SECONDS
from sessionflow.operators.filters import filter_user_actions
from sessionflow.operators.sessions import (
    consecutive_gaps,
    exact_time_windows,
    session_slots,
    session_summary as summarise_sessions,
    sessionize,
)
from sessionflow.sources.tables import USAGE_EVENTS, load

def _labelable():
    """Rows that can carry a session id: user, product and time all present."""
    return F.col("user_id").isNotNull() & F.col("product_code").isNotNull() & F.col("timestamp").isNotNull()


def action_keys(usage: DataFrame) -> DataFrame:
    """One row per distinct natural key of the user actions, NULL parts included."""
    return filter_user_actions(usage).select(*NATURAL_KEY).distinct()


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of all user actions."""
    return summarise_sessions(session_slots(filter_user_actions(load(spark, data_dir, USAGE_EVENTS))))


def sessionize_actions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Every distinct user-action key with its session id; NULL id when a part is NULL."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    labelled = sessionize(
        action_keys(usage), gap_seconds=gap_seconds, keep_unlabelled=True, with_copies=filter_user_actions(usage)
    )
    return labelled.withColumn("date", F.to_date("timestamp")).select(*NATURAL_KEY, "date", "session_id")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: user, product, id, first and last time, duration, actions."""
    return _sessions(spark, data_dir)


def size_histogram(summary: DataFrame) -> DataFrame:
    """Sessions per (product, number of actions) with their share of the product's sessions.

    The share window runs over the histogram, a few hundred rows per product.
    """
    hist = summary.groupBy("product_code", "actions").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("product_code"))
    return hist.withColumn("share", F.col("sessions") / total)


def session_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of sessions by number of actions, per product."""
    summary = _sessions(spark, data_dir)
    return size_histogram(summary).select("product_code", "actions", "sessions", "share")


def product_usage(slots: DataFrame) -> DataFrame:
    """Per (date, product): active users, sessions started that day and actions.

    A slot of 300 seconds never spans midnight, so slots add up to days. They
    are summed per user first, which leaves one row per user to count.
    """
    starts = F.count(F.when(F.col("first_second") == F.col("start"), 1))
    users = slots.groupBy(F.to_date("first.timestamp").alias("date"), "product_code", "user_id").agg(
        starts.alias("starts"), F.sum("actions").alias("n")
    )
    return users.groupBy("date", "product_code").agg(
        F.count(F.lit(1)).alias("users"), F.sum("starts").alias("sessions_started"), F.sum("n").alias("actions")
    )


def daily_product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage per product: active users, sessions started and user actions."""
    return product_usage(session_slots(filter_user_actions(load(spark, data_dir, USAGE_EVENTS))))


def hourly_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started per hour of day (wall clock, as written) and product."""
    summary = _sessions(spark, data_dir)
    return summary.groupBy("product_code", F.hour("session_start").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def top_users(summary: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` users per product by sessions (ties by user id), exact.

    Ranking all users of a product in one window would sort every user of the
    product in one task. Users are first ranked inside ``salt_buckets`` hash
    groups per product and only each group's top ``k`` goes to the final
    per-product ranking, which then sees at most ``k * salt_buckets`` rows.
    """
    per_user = summary.groupBy("product_code", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("actions").alias("actions")
    )
    order = [F.col("sessions").desc(), F.col("user_id").asc()]
    salt = F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets))
    local = per_user.withColumn("_sf_salt", salt).withColumn(
        "_sf_r", F.row_number().over(Window.partitionBy("product_code", "_sf_salt").orderBy(*order))
    )
    local = local.where(F.col("_sf_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("product_code").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "product_code", F.col("rank").cast("int"), "user_id", "sessions", F.col("actions").cast("long")
    )


def top_users_by_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Users with the most sessions per product, ranked 1..k."""
    return top_users(_sessions(spark, data_dir), k)


def gap_histogram(keys: DataFrame, max_gap: int = 600, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Gaps 0..max_gap between consecutive distinct keys, with whether they continue a session."""
    gaps = consecutive_gaps(keys).where(F.col("gap_seconds").between(0, max_gap))
    return gaps.groupBy("gap_seconds").agg(F.sum("pairs").alias("pairs")).withColumn(
        "continues", F.col("gap_seconds") <= F.lit(gap_seconds)
    ).select(F.col("gap_seconds").cast("long"), "pairs", "continues")


def session_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of gaps between consecutive actions around the session limit."""
    keys = action_keys(load(spark, data_dir, USAGE_EVENTS)).where(_labelable())
    return gap_histogram(keys)


def exact_time_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap windows on exact timestamps (300.9 s splits), one row per window."""
    actions = filter_user_actions(load(spark, data_dir, USAGE_EVENTS))
    return exact_time_windows(actions, distinct=["event_id"]).select(
        "user_id", "product_code", "window_start", "window_end", "actions"
    )


def duration_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of session duration per product.

    ``percentile_approx`` returns actual values whose rank error is at most
    ``1 / accuracy`` of the sessions, from a mergeable sketch per task.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    out = summary.groupBy("product_code").agg(q.alias("_sf_q"))
    return out.select(
        "product_code",
        *[F.col("_sf_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile session duration per product."""
    return duration_quantiles(_sessions(spark, data_dir))


# Reference SQL (DuckDB) for the exact reports, over a view named usage_events.
_LABELLED_ACTIONS_CTE = """
k AS (
  SELECT DISTINCT user_id, event_id, timestamp, product_code FROM usage_events
  WHERE event_id IN ('a', 'b', 'c') AND user_id IS NOT NULL AND product_code IS NOT NULL
    AND timestamp IS NOT NULL),
m AS (SELECT *, epoch_us(timestamp) // 1000000 AS s FROM k),
mk AS (
  SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 300 THEN s END AS mark
  FROM m WINDOW w AS (PARTITION BY user_id, product_code ORDER BY s)),
lab AS (
  SELECT *, max(mark) OVER (PARTITION BY user_id, product_code ORDER BY s
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start
  FROM mk),
sess AS (
  SELECT user_id, product_code, user_id || '#' || product_code || '#' || CAST(start AS VARCHAR) AS session_id,
         min(timestamp) AS session_start, max(timestamp) AS session_end,
         max(s) - min(s) AS duration_seconds, count(*) AS actions
  FROM lab GROUP BY user_id, product_code, start)
"""

SESSIONIZE_ACTIONS_SQL = (
    "WITH" + _LABELLED_ACTIONS_CTE + """,
allk AS (SELECT DISTINCT user_id, event_id, timestamp, product_code FROM usage_events
         WHERE event_id IN ('a', 'b', 'c'))
SELECT allk.user_id, allk.event_id, allk.timestamp, allk.product_code,
       CAST(allk.timestamp AS DATE) AS date,
       allk.user_id || '#' || allk.product_code || '#' || CAST(lab.start AS VARCHAR) AS session_id
FROM allk LEFT JOIN lab
  ON allk.user_id = lab.user_id AND allk.event_id = lab.event_id
 AND allk.timestamp = lab.timestamp AND allk.product_code = lab.product_code
"""
)

SESSION_SUMMARY_SQL = "WITH" + _LABELLED_ACTIONS_CTE + " SELECT * FROM sess"

SESSION_SIZE_HISTOGRAM_SQL = (
    "WITH"
    + _LABELLED_ACTIONS_CTE
    + """
SELECT product_code, actions, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY product_code) AS share
FROM sess GROUP BY product_code, actions
"""
)

DAILY_PRODUCT_USAGE_SQL = (
    "WITH"
    + _LABELLED_ACTIONS_CTE
    + """,
a AS (SELECT CAST(timestamp AS DATE) AS date, product_code, count(DISTINCT user_id) AS users,
             count(*) AS actions FROM lab GROUP BY ALL),
st AS (SELECT CAST(session_start AS DATE) AS date, product_code, count(*) AS n FROM sess GROUP BY ALL)
SELECT a.date, a.product_code, a.users, coalesce(st.n, 0) AS sessions_started, a.actions
FROM a LEFT JOIN st ON a.date = st.date AND a.product_code = st.product_code
"""
)

HOURLY_SESSION_STARTS_SQL = (
    "WITH"
    + _LABELLED_ACTIONS_CTE
    + " SELECT product_code, CAST(hour(session_start) AS INTEGER) AS hour, count(*) AS sessions FROM sess GROUP BY ALL"
)

TOP_USERS_BY_SESSIONS_SQL = (
    "WITH"
    + _LABELLED_ACTIONS_CTE
    + """,
u AS (SELECT product_code, user_id, count(*) AS sessions, sum(actions) AS actions FROM sess GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY sessions DESC, user_id) AS rank FROM u)
SELECT product_code, CAST(rank AS INTEGER) AS rank, user_id, sessions, CAST(actions AS BIGINT) AS actions
FROM r WHERE rank <= 10
"""
)

SESSION_GAP_HISTOGRAM_SQL = (
    "WITH"
    + _LABELLED_ACTIONS_CTE
    + """,
g AS (SELECT s - lag(s) OVER (PARTITION BY user_id, product_code ORDER BY s) AS gap FROM m)
SELECT gap AS gap_seconds, count(*) AS pairs, gap <= 300 AS continues
FROM g WHERE gap BETWEEN 0 AND 600 GROUP BY gap
"""
)

EXACT_TIME_SESSION_WINDOWS_SQL = """
WITH k AS (
  SELECT DISTINCT user_id, event_id, timestamp, product_code FROM usage_events
  WHERE event_id IN ('a', 'b', 'c') AND user_id IS NOT NULL AND product_code IS NOT NULL
    AND timestamp IS NOT NULL),
m AS (SELECT *, epoch_us(timestamp) AS us FROM k),
mk AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 300000000 THEN us END AS mark
  FROM m WINDOW w AS (PARTITION BY user_id, product_code ORDER BY us)),
lab AS (
  SELECT *, max(mark) OVER (PARTITION BY user_id, product_code ORDER BY us
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start
  FROM mk)
SELECT user_id, product_code, min(timestamp) AS window_start,
       max(timestamp) + INTERVAL 300 SECOND AS window_end, count(*) AS actions
FROM lab GROUP BY user_id, product_code, start
"""
