"""Session labelling: hand-written boundary cases and agreement with a plain model."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import events, python_sessions
from sessionflow.operators.dedupe import distinct_by_key
from sessionflow.operators.filters import filter_user_actions
from sessionflow.operators.sessions import consecutive_gaps, exact_time_windows, rows_without_session, session_starts, sessionize

# Made-up users and products for the boundary cases.
CASE_A = [
    ("u1", "a", "2024-01-10 12:00:00", "VS", "u1#VS#1704888000"),
    ("u1", "b", "2024-01-10 12:05:00", "VS", "u1#VS#1704888000"),
    ("u1", "c", "2024-01-10 12:10:00.900", "VS", "u1#VS#1704888000"),
    ("u1", "a", "2024-01-10 12:15:01", "VS", "u1#VS#1704888901"),
    ("u1", "b", "2024-01-10 12:15:01", "VS", "u1#VS#1704888901"),
    ("u1", "a", "2024-01-10 12:01:00", "IJ", "u1#IJ#1704888060"),
    ("u2", "a", "2024-01-10 12:00:00", "VS", "u2#VS#1704888000"),
    ("u2", "d", "2024-01-10 12:04:00", "VS", None),
    ("u2", "b", "2024-01-10 12:08:00", "VS", "u2#VS#1704888480"),
    ("u3", "a", "2024-01-10 23:58:00", "PC", "u3#PC#1704931080"),
    ("u3", "b", "2024-01-11 00:02:00", "PC", "u3#PC#1704931080"),
]


def test_boundary_cases(spark):
    df = filter_user_actions(events(spark, [r[:4] for r in CASE_A]))
    got = {
        (r.user_id, r.event_id, r.timestamp, r.product_code): r.session_id
        for r in sessionize(df).collect()
    }
    expected = {
        (u, k, dt.datetime.fromisoformat(t), p): sid for u, k, t, p, sid in CASE_A if sid is not None
    }
    assert got == expected
    assert len(set(got.values())) == 6


def test_before_1970_starts_keep_their_epoch(spark):
    # Two actions 100 s apart before 1970: one session starting at -1000.
    base = dt.datetime(1970, 1, 1)
    df = events(
        spark,
        [("u", "a", base - dt.timedelta(seconds=1000), "VS"), ("u", "b", base - dt.timedelta(seconds=900), "VS")],
    )
    ids = {r.session_id for r in sessionize(df).collect()}
    assert ids == {"u#VS#-1000"}


def test_rows_without_key_are_split_off(spark):
    df = events(spark, [("u", "a", "2024-01-10 12:00:00", None), ("u", "a", "2024-01-10 12:00:00", "VS")])
    assert rows_without_session(df).count() == 1
    assert [r.session_id for r in sessionize(df).collect()] == ["u#VS#1704888000"]


def test_exact_windows_split_at_300_9_seconds(spark):
    df = events(
        spark,
        [
            ("u", "a", "2024-01-10 12:00:00", "VS"),
            ("u", "b", "2024-01-10 12:05:00", "VS"),
            ("u", "c", "2024-01-10 12:10:00.900", "VS"),
        ],
    )
    rows = sorted(exact_time_windows(df).collect(), key=lambda r: r.window_start)
    assert [r.actions for r in rows] == [2, 1]
    assert rows[0].window_end == dt.datetime(2024, 1, 10, 12, 10)


def test_start_hint_continues_an_earlier_session(spark):
    rows = [("u", "p", 1000, 400), ("u", "p", 1200, None), ("u", "p", 1600, None)]
    df = spark.createDataFrame(rows, "user_id string, product_code string, t long, hint long")
    got = sorted((r.t, r.session_start) for r in session_starts(df, "t", gap=300, start_hint="hint").collect())
    assert got == [(1000, 400), (1200, 400), (1600, 1600)]


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["VS", "IJ"]), st.integers(-2000, 20000)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, gap=st.sampled_from([0, 1, 7, 299, 300, 301, 1000, 21600]))
def test_slot_labelling_equals_single_pass_model(spark, rows, gap):
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "user_id string, product_code string, t long")
    got = {(r.user_id, r.product_code, r.t): r.start for r in session_starts(df, "t", gap=gap, out="start").collect()}
    assert got == python_sessions(rows, gap)


def test_distinct_by_key_keeps_earliest_lineage(spark):
    rows = [
        ("u", "a", dt.datetime(2024, 1, 1, 12), "VS", dt.date(2024, 1, 2), "f2"),
        ("u", "a", dt.datetime(2024, 1, 1, 12), "VS", dt.date(2024, 1, 1), "f9"),
        ("u", "a", dt.datetime(2024, 1, 1, 12), "VS", dt.date(2024, 1, 1), "f3"),
        (None, "a", None, None, dt.date(2024, 1, 3), "f1"),
        (None, "a", None, None, dt.date(2024, 1, 2), "f1"),
    ]
    df = spark.createDataFrame(
        rows, "user_id string, event_id string, timestamp timestamp_ntz, product_code string, _ingest_date date, _source_file string"
    )
    out = sorted(
        (r.user_id or "", r._ingest_date, r._source_file)
        for r in distinct_by_key(df, order=("_ingest_date", "_source_file")).collect()
    )
    assert out == [("", dt.date(2024, 1, 2), "f1"), ("u", dt.date(2024, 1, 1), "f3")]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.sampled_from([1, 60, 3600]))
def test_gaps_equal_a_plain_pass(spark, rows, bucket):
    base = dt.datetime(1970, 1, 1)
    df = spark.createDataFrame(
        [(u, p, base + dt.timedelta(seconds=t // 10)) for u, p, t in rows], "user_id string, product_code string, timestamp timestamp_ntz"
    )
    expected = Counter()
    for key in {r[:2] for r in rows}:
        times = sorted(t // 10 for u, p, t in rows if (u, p) == key)
        expected.update(b - a for a, b in zip(times, times[1:], strict=False))
    got = Counter()
    for r in consecutive_gaps(df, bucket_seconds=bucket).collect():
        got[r.gap_seconds] += r.pairs
    assert got == expected
