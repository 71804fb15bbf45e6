"""Insert-if-absent, audit helpers and date-list filters on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from sessionflow.operators.dedupe import duplicate_keys, first_delivery_per_key, redeliveries
from sessionflow.operators.filters import filter_date_range, filter_lateness, filter_user_actions
from sessionflow.plans import audits
from sessionflow.plans.merges import insert_if_absent

KEY_SCHEMA = "user_id string, event_id string, timestamp timestamp_ntz, product_code string, source string"
T0 = dt.datetime(2024, 1, 10, 12)


def test_insert_if_absent_law(spark, scratch):
    target = f"{scratch}/target"
    spark.createDataFrame(
        [("u", "a", T0, "VS", "target"), (None, "a", T0, None, "target")], KEY_SCHEMA
    ).write.parquet(target)
    new = spark.createDataFrame(
        [
            ("u", "a", T0, "VS", "new"),  # already there
            (None, "a", T0, None, "new"),  # already there, NULL parts match NULL parts
            ("u", "b", T0, "VS", "new"),  # new, twice: both copies stay
            ("u", "b", T0, "VS", "new"),
        ],
        KEY_SCHEMA,
    )
    insert_if_absent(spark, new, target)
    assert spark.read.parquet(target).count() == 4
    insert_if_absent(spark, new, target)
    assert spark.read.parquet(target).count() == 4


def test_plain_equality_inserts_null_keys_again(spark, scratch):
    target = f"{scratch}/target"
    spark.createDataFrame([(None, "a", T0, None, "target")], KEY_SCHEMA).write.parquet(target)
    new = spark.createDataFrame([(None, "a", T0, None, "new")], KEY_SCHEMA)
    insert_if_absent(spark, new, target, null_safe=False)
    assert spark.read.parquet(target).count() == 2


def _usage(spark):
    rows = [
        ("u", "a", T0, "VS", dt.date(2024, 1, 10), "batch_2024-01-10/part-0.parquet"),
        ("u", "a", T0, "VS", dt.date(2024, 1, 10), "batch_2024-01-10/part-1.parquet"),
        ("u", "a", T0, "VS", dt.date(2024, 1, 12), "batch_2024-01-12/part-0.parquet"),
        ("u", "A", T0, "VS", dt.date(2024, 1, 12), "batch_2024-01-12/part-0.parquet"),
        ("u", "a", None, "VS", dt.date(2024, 1, 12), "batch_2024-01-12/part-0.parquet"),
        ("u", "a", T0 - dt.timedelta(days=7), "VS", dt.date(2024, 1, 12), "batch_2024-01-12/part-0.parquet"),
        ("u", "a", T0 + dt.timedelta(days=3), "VS", dt.date(2024, 1, 12), "batch_2024-01-12/part-0.parquet"),
    ]
    return spark.createDataFrame(
        rows,
        "user_id string, event_id string, timestamp timestamp_ntz, product_code string, batch_date date, file_name string",
    )


def test_key_reports(spark):
    usage = _usage(spark)
    dup = duplicate_keys(usage).collect()
    assert [(r.n, r.deliveries) for r in dup] == [(3, 2)]
    first = {r.event_id: r for r in first_delivery_per_key(filter_user_actions(usage)).collect() if r.timestamp == T0}
    assert first["a"].first_batch_date == dt.date(2024, 1, 10)
    assert first["a"].first_file.endswith("part-0.parquet") and first["a"].copies == 3
    assert "A" not in first
    red = redeliveries(usage).collect()
    assert [(r.first_delivery, r.last_delivery, r.deliveries, r.rows) for r in red] == [
        (dt.date(2024, 1, 10), dt.date(2024, 1, 12), 2, 3)
    ]


def test_lateness_and_ranges(spark):
    usage = _usage(spark).withColumn("date", F.to_date("timestamp"))
    kept = filter_lateness(usage).collect()
    assert len(kept) == 4  # NULL time, 9 days late and one day ahead drop out
    assert filter_date_range(usage, start="2024-01-11").count() == 1
    assert filter_date_range(usage, end="2024-01-10").count() == 5
    assert filter_date_range(usage).count() == usage.count()


def test_audit_helpers(spark):
    labelled = spark.createDataFrame(
        [
            ("u", "a", T0, "VS", dt.date(2024, 1, 10), "u#VS#1", dt.date(2024, 1, 10)),
            ("u", "b", T0, "VS", dt.date(2024, 1, 10), "u#VS#1", dt.date(2024, 1, 11)),
            ("u", "b", T0, "VS", dt.date(2024, 1, 10), "u#VS#2", dt.date(2024, 1, 11)),
        ],
        "user_id string, event_id string, timestamp timestamp_ntz, product_code string, date date, "
        "session_id string, _ingest_date date",
    )
    per = audits.deliveries_per_session(labelled).collect()
    assert [(r.session_id, r.num_of_source_files) for r in per] == [("u#VS#1", 2), ("u#VS#2", 1)]
    assert audits.session_rows(labelled, "u#VS#1").count() == 2
    counts = audits.key_count(labelled).first()
    assert (counts.rows, counts.distinct_keys, counts.keys_with_several_ids) == (3, 2, 1)
    assert audits.session_count(labelled).first().sessions == 2
    micros = audits.with_epoch_micros(labelled).first().timestamp_long
    assert micros == int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert audits.distinct_rows(labelled, "t").first().distinct_rows == 3
    days = spark.createDataFrame([(dt.date(2024, 1, 10),), (dt.date(2024, 1, 10),)], "d date")
    assert audits.rows_on_dates(labelled, days).count() == 3
    assert audits.rows_on_dates(labelled, [dt.date(2024, 1, 9)]).count() == 0
    assert "session_id" not in audits.rows_on_dates(labelled, [dt.date(2024, 1, 10)]).columns


def test_ensure_table_creates_once_and_keeps_data(spark, scratch):
    from sessionflow.model import SILVER
    from sessionflow.sources import tables

    warehouse = f"{scratch}/wh"
    assert tables.read_table(spark, SILVER, warehouse).count() == 0
    tables.ensure_table(spark, SILVER, warehouse)
    assert tables.read_table(spark, SILVER, warehouse).count() == 0
    row = spark.createDataFrame(
        [("u", "a", T0, "VS", T0.date(), "file:/x/batch_2024-01-10/p.parquet", T0, T0.date())],
        "user_id string, event_id string, timestamp timestamp_ntz, product_code string, date date, "
        "_source_file string, _ingest_ts timestamp, _ingest_date date",
    )
    tables.append(row, SILVER, warehouse)
    tables.ensure_table(spark, SILVER, warehouse)
    assert tables.read_table(spark, SILVER, warehouse).count() == 1
