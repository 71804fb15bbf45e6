"""Retention, rolling users, transitions and row fates on a few made-up rows and against SQL."""

import datetime as dt

import duckdb

from helpers import ts
from sessionflow.plans import audits, usage_patterns

D = dt.date


def _usage(spark, rows):
    data = [(u, k, ts(t) if t else None, p, D.fromisoformat(d)) for u, k, t, p, d in rows]
    return spark.createDataFrame(data, "user_id string, event_id string, timestamp timestamp_ntz, product_code string, batch_date date")


def test_retention_and_rolling_users(spark):
    usage = _usage(spark, [
        ("u", "a", "2025-07-01 10:00:00", "VS", "2025-07-01"), ("u", "b", "2025-07-04 10:00:00", "VS", "2025-07-05"),
        ("v", "a", "2025-07-01 11:00:00", "VS", "2025-07-02"), ("w", "a", "2025-07-09 11:00:00", "IJ", "2025-07-09"),
        ("v", "a", "2025-06-01 11:00:00", "VS", "2025-07-02"), ("v", "d", "2025-07-02 11:00:00", "VS", "2025-07-02")])
    days = usage_patterns.active_days(usage)
    assert sorted(map(tuple, usage_patterns.retention(days).collect())) == [
        ("IJ", D(2025, 7, 9), 0, 1, 1, 1.0), ("VS", D(2025, 7, 1), 0, 2, 2, 1.0), ("VS", D(2025, 7, 1), 3, 2, 1, 0.5)]
    rolling = {(r["date"].day, r["product_code"]): (r["users_1d"], r["users_7d"], r["users_28d"]) for r in usage_patterns.rolling_users(days).collect()}
    assert rolling == {(1, "VS"): (2, 2, 2), (2, "VS"): (0, 2, 2), (3, "VS"): (0, 2, 2), (4, "VS"): (1, 2, 2), (5, "VS"): (0, 2, 2),
                       (6, "VS"): (0, 2, 2), (7, "VS"): (0, 2, 2), (8, "VS"): (0, 1, 2), (9, "VS"): (0, 1, 2), (9, "IJ"): (1, 1, 1)}


def test_row_fates(spark):
    row = ("u", "a", "2025-07-01 10:00:00", "VS")
    usage = _usage(spark, [(*row, "2025-07-01"), (*row, "2025-07-01"), (*row, "2025-07-02"), ("u", "a", None, "VS", "2025-07-01"),
        ("u", "a", "2025-07-02 10:00:00", "VS", "2025-07-01"), ("u", "a", "2025-06-01 10:00:00", "VS", "2025-07-01"),
        ("u", "d", "2025-07-01 10:00:00", "VS", "2025-07-01"), (None, "a", "2025-07-01 10:00:00", "VS", "2025-07-01")])
    got = {(r["batch_date"].day, r["fate"]): r["rows"] for r in usage_patterns.row_fates(usage).collect()}
    assert got == {(1, "labelled"): 1, (1, "copy"): 1, (2, "already_loaded"): 1, (1, "no_time"): 1, (1, "future"): 1, (1, "too_old"): 1,
                   (1, "not_action"): 1, (1, "no_session"): 1}


def test_transitions_equal_sql(spark, sf0001):
    con = duckdb.connect()
    want = con.sql(f"""
        WITH k AS (SELECT DISTINCT user_id u, product_code p, event_id e, timestamp t, epoch_us(timestamp) // 1000000 s
                   FROM '{sf0001}/usage_events.parquet' WHERE event_id IN ('a', 'b', 'c') AND user_id IS NOT NULL AND product_code IS NOT NULL AND timestamp IS NOT NULL),
        n AS (SELECT *, coalesce(s - lag(s) OVER w > 300, true) AS begins FROM k WINDOW w AS (PARTITION BY u, p ORDER BY t, e)),
        m AS (SELECT *, lead(begins, 1, true) OVER w AS last, lead(e) OVER w AS following FROM n WINDOW w AS (PARTITION BY u, p ORDER BY t, e)),
        x AS (SELECT p, e AS f, CASE WHEN last THEN 'end' ELSE following END AS g FROM m UNION ALL SELECT p, 'start', e FROM m WHERE begins)
        SELECT p, f, g, count(*) FROM x GROUP BY ALL""").fetchall()
    got = usage_patterns.action_transitions(spark, sf0001).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)


def test_session_lookup_takes_the_most_delivered_session(spark, sf0001):
    top = audits.stored_deliveries_per_session(spark, sf0001).first()
    rows = audits.events_of_session(spark, sf0001).collect()
    assert {r["session_id"] for r in rows} == {top["session_id"]}
    assert len({r["_ingest_date"] for r in rows}) == top["num_of_source_files"]
    assert audits.events_of_session(spark, sf0001, "unknown").count() == 0
