import datetime as dt
import uuid

import pytest

from sessionflow.plans import first_deliveries
from sessionflow.plans.first_deliveries import COLUMNS, register_events
from sessionflow.sources.keyed_tables import KeyedTable
from sessionflow.sources.tables import USAGE_EVENTS, load

DAY = dt.date(2024, 1, 10)


def delivered(spark, rows):
    """Rows of ``(user, day of the event, delivery day)``, made up for the test."""
    at = [(u, "a", dt.datetime(2024, 1, d, 8), None if u == "p" else "VS", dt.date(2024, 1, b), f"f{b}") for u, d, b in rows]
    return spark.createDataFrame(
        at, "user_id string, event_id string, timestamp timestamp_ntz, product_code string, batch_date date, file_name string"
    )


@pytest.fixture()
def register(spark, scratch):
    table = KeyedTable(f"register_{uuid.uuid4().hex[:8]}", f"{scratch}/register", COLUMNS, "date", 4)
    table.declare(spark)
    yield table
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def held(spark, table):
    rows = spark.table(table.name).select("user_id", "date", "first_batch_date").collect()
    return sorted(((r[0], r[1].day, r[2].day) for r in rows), key=str)


def test_each_event_keeps_its_first_delivery(spark, register):
    usage = delivered(spark, [("u", 9, 9), ("u", 9, 9), ("u", 9, 10), (None, 9, 9), (None, 9, 10), ("p", 8, 9), ("p", 8, 10),
                              ("v", 10, 10), ("old", 1, 10), ("early", 11, 10)])
    for day in (DAY - dt.timedelta(days=1), DAY, DAY):  # the last delivery comes twice
        register_events(usage, register, day, day)
    assert held(spark, register) == sorted([("u", 9, 9), (None, 9, 9), ("p", 8, 9), ("v", 10, 10)], key=str)


def test_register_is_found_again_by_its_folder(spark, register):
    register_events(delivered(spark, [("u", 9, 9)]), register, DAY - dt.timedelta(days=1), DAY)
    spark.sql(f"DROP TABLE {register.name}")
    register.declare(spark)
    register_events(delivered(spark, [("u", 9, 10), ("v", 9, 10)]), register, DAY, DAY)
    assert held(spark, register) == [("u", 9, 9), ("v", 9, 10)]


def test_daily_load_does_not_shuffle_the_register(spark, register):
    register_events(delivered(spark, [("u", 9, 9)]), register, DAY - dt.timedelta(days=1), DAY)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the register were large
    try:
        joined = register.absent(delivered(spark, [("w", 9, 10)]), spark.table(register.name))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    whole_keys, null_keys = plan.split("LeftAnti")[1:]
    assert "Bucketed: true" in whole_keys and whole_keys.count("Exchange") == 1  # the new rows
    assert "isnull(user_id" in null_keys and "NestedLoop" not in plan


def test_register_gets_buckets_for_its_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(first_deliveries, "ROWS_PER_BUCKET", 100)
    events = first_deliveries.first_deliveries(spark, sf0001)
    rows = load(spark, sf0001, USAGE_EVENTS).count()
    assert rows >= 1000
    name = events._jdf.queryExecution().analyzed().toString().split("SubqueryAlias ")[1].split()[0]
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    assert int(described["Num Buckets"]) == rows // 100
