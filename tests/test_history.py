"""An older labelled table and new deliveries become one, and deliveries written by day can be written again."""

import datetime as dt

import pytest

from helpers import events
from sessionflow.sources.deliveries import read_delivery, write_deliveries


def test_writing_a_day_again_replaces_it(spark, scratch):
    rows = [("u", "a", "2024-01-10 12:00:00.000001", "VS"), ("u", "a", "2024-01-10 12:00:00.000001", "VS"), (None, None, None, None)]
    days = events(spark, rows).selectExpr("*", "date'2024-01-10' AS batch_date")
    other = events(spark, rows[:1]).selectExpr("*", "date'2024-01-11' AS batch_date")
    write_deliveries(days.union(other), scratch)
    write_deliveries(days, scratch)
    assert read_delivery(spark, scratch, "2024-01-10").count() == 3
    assert [r["timestamp"] for r in read_delivery(spark, scratch, "2024-01-11").collect()] == [dt.datetime(2024, 1, 10, 12, 0, 0, 1)]
    with pytest.raises(ValueError):
        write_deliveries(days.selectExpr("* EXCEPT (batch_date)", "CAST(NULL AS date) AS batch_date"), scratch)


def test_a_delivered_file_may_be_a_folder_of_parts(spark, scratch):
    rows = [("u", "a", f"2024-01-10 12:00:0{i}", "VS") for i in range(8)]
    events(spark, rows).repartition(3).write.parquet(f"{scratch}/batch_2024-01-10/part-001-1.parquet")
    files = {r["_source_file"] for r in read_delivery(spark, scratch, "2024-01-10").collect()}
    assert len(files) == 1 and files.pop().endswith("/batch_2024-01-10/part-001-1.parquet")
