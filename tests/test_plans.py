"""Physical plans: pruning reaches the scan, no Python in the hot path, no cartesian joins."""

import pytest
from pyspark.sql import functions as F

from helpers import events
from sessionflow.model import BRONZE, GOLD, SILVER, SOURCE_SCHEMA, parse_date
from sessionflow.operators.filters import filter_arrival_day, filter_date_range
from sessionflow.plans import audits, delivery_checks, layers, session_reports, usage_patterns
from sessionflow.sources import tables
from sessionflow.sources.deliveries import write_delivery


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("plans"))
    write_delivery(
        events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS"), ("u1", "b", "2024-01-09 12:00:00", "VS")]),
        f"{root}/src",
        "2024-01-10",
    )
    layers.daily_run(spark, f"{root}/src", f"{root}/wh", "2024-01-10")
    return f"{root}/wh"


def test_arrival_day_read_prunes_partitions(spark, warehouse):
    df = filter_arrival_day(tables.read_table(spark, BRONZE, warehouse), "2024-01-10")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(_ingest_date" in text and "(_ingest_date" in text


def test_event_date_filter_reaches_the_scan(spark, warehouse):
    df = filter_date_range(tables.read_table(spark, BRONZE, warehouse), "2024-01-05", "2024-01-10")
    text = plan(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(timestamp" in text


def test_silver_and_gold_ranges_prune_date_partitions(spark, warehouse):
    for spec in (SILVER, GOLD):
        df = filter_date_range(tables.read_table(spark, spec, warehouse), "2024-01-05", "2024-01-10", ts=None)
        assert "PartitionFilters: [isnotnull(date" in plan(df)


def test_key_columns_only_in_anti_join_target(spark, warehouse):
    from sessionflow.operators.merge import rows_absent_from

    new = tables.read_table(spark, BRONZE, warehouse)
    out = rows_absent_from(new, tables.read_table(spark, SILVER, warehouse))
    text = plan(out)
    assert "ReadSchema: struct<user_id:string,event_id:string,timestamp:timestamp_ntz,product_code:string>" in text


@pytest.mark.parametrize(
    "query",
    [
        session_reports.sessionize_actions,
        session_reports.daily_product_usage,
        session_reports.top_users_by_sessions,
        session_reports.exact_time_session_windows,
        audits.distinct_key_count,
        delivery_checks.delivery_readiness,
    ],
)
def test_no_python_and_no_cartesian_product(spark, sf0001, query):
    text = plan(query(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_sessionize_splits_keys_by_time_slot(spark, sf0001):
    text = plan(session_reports.sessionize_actions(spark, sf0001))
    assert "hashpartitioning(user_id" in text and "_sf_slot" in text


def test_kind_filter_is_pushed_down(spark, sf0001):
    text = plan(delivery_checks.user_actions(spark, sf0001))
    assert "PushedFilters: [In(event_id, [a,b,c])]" in text


def test_bronze_load_reads_its_target_by_event_time(spark, warehouse, scratch, monkeypatch):
    from sessionflow.sources.deliveries import write_delivery

    write_delivery(spark.createDataFrame([], SOURCE_SCHEMA), scratch, "2024-01-10")
    written = []
    monkeypatch.setattr(tables, "append", lambda df, spec, path: written.append(plan(df)))
    layers.ingest(spark, scratch, warehouse, as_of="2024-01-10")
    assert written[0].count("GreaterThanOrEqual(timestamp") == 3


def test_null_safe_anti_join_is_an_equi_join(spark, warehouse):
    from sessionflow.operators.merge import rows_absent_from

    out = rows_absent_from(tables.read_table(spark, BRONZE, warehouse), tables.read_table(spark, SILVER, warehouse))
    text = plan(out)
    assert "LeftAnti" in text
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


def test_session_summary_shuffles_events_once(spark, sf0001):
    text = plan(session_reports.session_summary(spark, sf0001))
    assert text.split("\n\n")[0].count("Exchange") <= 2


def test_exact_time_windows_shuffle_events_once(spark, sf0001):
    text = plan(session_reports.exact_time_session_windows(spark, sf0001))
    assert text.split("\n\n")[0].count("Exchange") <= 2


def test_a_backlog_is_shuffled_once_per_layer(spark, scratch, monkeypatch):
    rows = [("u1", "a", "2024-01-10 12:00:00", "VS"), ("u1", "b", "2024-01-09 12:00:00", "VS")]
    days = ["2024-01-10", "2024-01-11"]
    for day in days:
        write_delivery(events(spark, rows), f"{scratch}/src", day)
    written, append = [], tables.append

    def seen(df, spec, warehouse, **how):
        # Without ``gather`` the rows are written where they are.
        written.append((plan(df).split("\n\n")[0].count("Exchange"), how.get("gather", True)))
        append(df, spec, warehouse, **how)

    monkeypatch.setattr(tables, "append", seen)
    there = layers.ingest_deliveries(spark, f"{scratch}/src", f"{scratch}/wh", map(parse_date, days))
    layers.arrivals_to_silver(spark, f"{scratch}/wh", there)
    assert written == [(1, False), (1, False)]
    assert tables.read_table(spark, SILVER, f"{scratch}/wh").count() == 2


def test_events_are_shuffled_by_day_and_not_by_key_to_be_counted(spark, warehouse, sf0001):
    counts = (
        audits.layer_audit(spark, warehouse),
        layers.layer_counts(spark, warehouse),
        audits.distinct_row_count(spark, sf0001),
        usage_patterns.delivered_row_fates(spark, sf0001),
    )
    for text in map(plan, counts):
        assert "hashpartitioning(_sf_day" in text and "hashpartitioning(user_id" not in text


def test_layer_tables_are_packed_tightly(spark, warehouse):
    files = [f for spec in (BRONZE, SILVER, GOLD) for f in tables.read_table(spark, spec, warehouse).inputFiles()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
