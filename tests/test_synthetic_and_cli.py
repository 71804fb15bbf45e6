"""Generated deliveries, the command line and catalog registration."""

import datetime as dt

from pyspark.sql import functions as F

from sessionflow import cli
from sessionflow.model import BRONZE, GOLD, SILVER
from sessionflow.operators.sessions import sessionize
from sessionflow.sources import tables
from sessionflow.sources.synthetic import delivery_events, generate_deliveries


def test_generated_delivery_shape_and_repeatability(spark):
    a = delivery_events(spark, "2024-03-10", seed=7)
    b = delivery_events(spark, "2024-03-10", seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    days = {r[0] for r in a.select(F.to_date("timestamp")).distinct().collect()}
    assert dt.date(2024, 3, 10) in days and 2 <= len(days) <= 6
    assert min(days) >= dt.date(2024, 3, 5)
    per_day = [r[1] for r in a.groupBy(F.to_date("timestamp")).count().collect()]
    assert all(100 <= n <= 300 for n in per_day)
    stats = a.agg(
        F.count_distinct("user_id"), F.min(F.hour("timestamp")), F.max(F.minute("timestamp"))
    ).first()
    assert stats[0] <= 100 and stats[1] == 12 and stats[2] <= 45
    assert {r[0] for r in a.select("product_code").distinct().collect()} <= {"VS", "IJ", "PC"}


def test_cli_daily_runs_match_a_full_labelling(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    generate_deliveries(spark, source, "2024-03-01", "2024-03-04", seed=3, users=5)
    for day in ("2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"):
        cli.main(["daily", "--source", source, "--warehouse", warehouse, "--as-of", day])
    silver = tables.read_table(spark, SILVER, warehouse)
    expected = {
        (r.user_id, r.event_id, r.timestamp, r.product_code): r.session_id
        for r in sessionize(silver).collect()
    }
    gold = tables.read_table(spark, GOLD, warehouse)
    got = {(r.user_id, r.event_id, r.timestamp, r.product_code): r.session_id for r in gold.collect()}
    assert got == expected and len(got) > 0
    bronze_rows = tables.read_table(spark, BRONZE, warehouse).count()
    cli.main(["bronze", "--source", source, "--warehouse", warehouse, "--as-of", "2024-03-04"])
    assert tables.read_table(spark, BRONZE, warehouse).count() == bronze_rows


def test_register_tables_in_the_session_catalog(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    generate_deliveries(spark, source, "2024-03-01", "2024-03-01", seed=1)
    cli.main(["daily", "--source", source, "--warehouse", warehouse, "--as-of", "2024-03-01"])
    tables.register_tables(spark, warehouse, "sessionflow_test_db")
    n = spark.sql("SELECT count(*) FROM sessionflow_test_db.events_gold").first()[0]
    assert n == tables.read_table(spark, GOLD, warehouse).count() > 0
