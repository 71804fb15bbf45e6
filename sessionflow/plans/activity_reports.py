"""Reports on accepted user actions: open sessions, funnels, subtotals, and what came before an action.

An event is accepted if it is dated at most five days before its delivery day, and
counts once however often it was delivered.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import epoch_seconds
from sessionflow.model import KNOWN_KINDS, NATURAL_KEY, SESSION_GAP_SECONDS, SESSION_KEYS, USER_ACTION_KINDS
from sessionflow.operators.filters import filter_lateness, filter_user_actions, with_event_date
from sessionflow.operators.last_before import last_event_before
from sessionflow.operators.sessions import session_slots
from sessionflow.sources.tables import USAGE_EVENTS, load

SYSTEM_KINDS = tuple(k for k in KNOWN_KINDS if k not in USER_ACTION_KINDS)
_DAY_SECONDS = 86_400


def accepted_events(usage: DataFrame) -> DataFrame:
    """Delivered rows within the lateness horizon, with their ``date``."""
    return filter_lateness(with_event_date(usage))


def open_sessions_peak(slots: DataFrame) -> DataFrame:
    """Per (date, product) the most sessions open in one second, and the first such second.

    A session is open from its first to its last whole second. It is cut at
    midnight, so that every date can be added up alone; openings and closings are
    counted per second first, which leaves at most one row per second of a day.
    """
    sessions = slots.groupBy(*SESSION_KEYS, "start").agg(F.max("last_second").alias("end"))
    day = F.explode(F.sequence(F.floor(F.col("start") / _DAY_SECONDS), F.floor(F.col("end") / _DAY_SECONDS)))
    parts = sessions.select("product_code", "start", "end", day.alias("day"))
    opened = F.greatest("start", F.col("day") * _DAY_SECONDS)
    changes = F.array(F.struct(opened.alias("second"), F.lit(1).alias("change")), F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change")))
    # What closes after midnight is still open at the end of the day.
    changes = parts.select("product_code", "day", F.inline(changes)).where(F.col("second") < (F.col("day") + 1) * _DAY_SECONDS)
    changes = changes.groupBy("product_code", "day", "second").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("product_code", "day").orderBy("second")
    counts = changes.select("product_code", "day", "second", F.sum("change").over(so_far).alias("open"))
    peaks = counts.groupBy("product_code", "day").agg(F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("peak"))
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    at = F.timestamp_add("SECOND", -F.col("peak.earliest"), epoch)
    return peaks.select(F.to_date(at).alias("date"), "product_code", F.col("peak.open").alias("peak_sessions"), at.alias("peak_at"))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions were open at once at the busiest moment of each day, per product."""
    return open_sessions_peak(session_slots(filter_user_actions(accepted_events(load(spark, data_dir, USAGE_EVENTS)))))


def funnel(actions: DataFrame, steps: Sequence[str] = USER_ACTION_KINDS, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per product and step the sessions in which all steps up to it occur in order, and their share.

    A slot of time is reduced to what it does to a session that has reached step
    0, 1, ... when the slot begins. Such functions are chained over the slots of a
    session, so its actions are never ordered as a whole.
    """
    steps = list(steps)

    def reached(places, from_step: int):
        wanted = F.array(*(F.lit(s) for s in steps))
        # One step more than there are keeps the index valid when all are reached.
        following = F.concat(wanted, F.array(F.lit(None).cast("string")))
        return F.aggregate(
            places, F.lit(from_step), lambda n, x: F.when(F.get(following, n) == x["event_id"], n + 1).otherwise(n)
        )

    places = F.array_sort(F.collect_list(F.struct("timestamp", "event_id")))
    slots = session_slots(actions, gap_seconds, places=places)
    slots = slots.select(
        *SESSION_KEYS, "start", F.struct("first_second", F.array(*(reached(F.col("places"), n) for n in range(len(steps) + 1))).alias("moves")).alias("slot")
    )
    slots_in_order = F.array_sort(F.collect_list("slot"))
    sessions = slots.groupBy(*SESSION_KEYS, "start").agg(
        F.aggregate(slots_in_order, F.lit(0), lambda n, slot: F.get(slot["moves"], n)).alias("reached")
    )
    counts = sessions.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("all"), *(F.count(F.when(F.col("reached") > n, 1)).alias(f"step{n}") for n in range(len(steps)))
    )
    rows = F.array(*(F.struct(F.lit(n + 1).alias("step"), F.lit(s).alias("event_id"), F.col(f"step{n}").alias("sessions")) for n, s in enumerate(steps)))
    return counts.select("product_code", "all", F.inline(rows)).select(
        "product_code", "step", "event_id", "sessions", (F.col("sessions") / F.col("all")).alias("share")
    )


def session_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = USER_ACTION_KINDS) -> DataFrame:
    """How many sessions go through the given actions in order, per product."""
    return funnel(filter_user_actions(accepted_events(load(spark, data_dir, USAGE_EVENTS))), steps)


def subtotals(actions: DataFrame) -> DataFrame:
    """Distinct users and actions by date, product and kind (level 3), with subtotals down to level 0."""
    levels = actions.select(*NATURAL_KEY, "date").distinct().rollup("date", "product_code", "event_id")
    # Each column that a level leaves out sets one more bit of its number.
    level = (3 - F.bit_count(F.grouping_id())).cast("int")
    counts = levels.agg(level.alias("level"), F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions"))
    return counts.select("level", "date", "product_code", "event_id", "users", "actions")


def usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and actions by date, product and kind, with subtotals and a grand total."""
    return subtotals(filter_user_actions(accepted_events(load(spark, data_dir, USAGE_EVENTS))))


def last_system_event_before_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user action with the latest system event that the same user had in the product before it."""
    accepted = accepted_events(load(spark, data_dir, USAGE_EVENTS))
    actions = filter_user_actions(accepted).select(*NATURAL_KEY).distinct()
    found = last_event_before(actions, filter_user_actions(accepted, SYSTEM_KINDS), ["event_id"])
    return found.select(*NATURAL_KEY, F.col("last_event.event_id").alias("system_event"), F.col("last_event.timestamp").alias("system_time"))


_ACCEPTED = """
WITH b AS (
  SELECT DISTINCT user_id, event_id, timestamp, product_code, CAST(timestamp AS DATE) AS date FROM usage_events
  WHERE CAST(timestamp AS DATE) BETWEEN batch_date - INTERVAL 5 DAY AND batch_date),
a AS (SELECT * FROM b WHERE event_id IN ('a', 'b', 'c'))"""

_SESSIONS = (
    _ACCEPTED
    + """,
k AS (SELECT *, epoch_us(timestamp) // 1000000 AS s FROM a WHERE user_id IS NOT NULL AND product_code IS NOT NULL),
m AS (
  SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 300 THEN s END AS mark
  FROM k WINDOW w AS (PARTITION BY user_id, product_code ORDER BY s)),
l AS (
  SELECT *, max(mark) OVER (PARTITION BY user_id, product_code ORDER BY s
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start FROM m)"""
)

PEAK_OPEN_SESSIONS_SQL = (
    _SESSIONS
    + """,
i AS (SELECT product_code, start, max(s) AS stop FROM l GROUP BY user_id, product_code, start),
-- The number of open sessions only grows where one starts, or at midnight.
t AS (SELECT product_code, start AS sec FROM i
      UNION SELECT product_code, unnest(generate_series((start // 86400 + 1) * 86400, stop, 86400)) FROM i),
n AS (SELECT t.product_code, t.sec, count(*) AS open FROM t JOIN i ON i.product_code = t.product_code AND t.sec BETWEEN i.start AND i.stop
      GROUP BY ALL)
SELECT CAST(make_timestamp(sec * 1000000) AS DATE) AS date, product_code, open AS peak_sessions, make_timestamp(sec * 1000000) AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY product_code, sec // 86400 ORDER BY open DESC, sec) = 1
"""
)

SESSION_FUNNEL_SQL = (
    _SESSIONS
    + """,
x AS (SELECT product_code, string_agg(event_id, '' ORDER BY timestamp, event_id) AS path FROM l GROUP BY user_id, product_code, start),
p AS (SELECT * FROM (VALUES (1, 'a', '%a%'), (2, 'b', '%a%b%'), (3, 'c', '%a%b%c%')) AS p(step, event_id, pattern))
SELECT product_code, step, event_id, count(*) FILTER (WHERE path LIKE pattern) AS sessions,
       count(*) FILTER (WHERE path LIKE pattern) / count(*) AS share
FROM x, p GROUP BY ALL
"""
)

USAGE_SUBTOTALS_SQL = (
    _ACCEPTED
    + """
SELECT 3 AS level, date, product_code, event_id, count(DISTINCT user_id) AS users, count(*) AS actions FROM a GROUP BY date, product_code, event_id
UNION ALL SELECT 2, date, product_code, NULL, count(DISTINCT user_id), count(*) FROM a GROUP BY date, product_code
UNION ALL SELECT 1, date, NULL, NULL, count(DISTINCT user_id), count(*) FROM a GROUP BY date
UNION ALL SELECT 0, NULL, NULL, NULL, count(DISTINCT user_id), count(*) FROM a
"""
)

LAST_SYSTEM_EVENT_BEFORE_ACTION_SQL = (
    _ACCEPTED
    + """,
d AS (SELECT user_id, product_code, timestamp, max(event_id) AS event_id FROM b WHERE event_id IN ('d', 'e', 'f') GROUP BY ALL)
SELECT a.user_id, a.event_id, a.timestamp, a.product_code, d.event_id AS system_event, d.timestamp AS system_time
FROM a ASOF LEFT JOIN d ON a.user_id = d.user_id AND a.product_code = d.product_code AND a.timestamp > d.timestamp
"""
)
