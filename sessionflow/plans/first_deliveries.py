"""A register of events: each accepted event once, with the delivery that brought it first."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.model import LATENESS_DAYS
from sessionflow.operators.dedupe import first_delivery_per_key, gathered_by_day
from sessionflow.operators.filters import filter_lateness, with_event_date
from sessionflow.sources.keyed_tables import KeyedTable
from sessionflow.sources.tables import USAGE_EVENTS, load
from sessionflow.sources.workspace import new_work_dir

COLUMNS = (
    "user_id string, event_id string, timestamp timestamp_ntz, product_code string, "
    "first_batch_date date, first_file string, date date"
)

# Delivered rows for each bucket of a new register. One task writes a bucket.
ROWS_PER_BUCKET = 1_000_000


def register_events(usage: DataFrame, register: KeyedTable, first: _dt.date, last: _dt.date) -> None:
    """Add the accepted events of the deliveries ``first .. last`` that the register does not hold.

    Deliveries have to be added in the order of their days, or an event keeps
    the delivery that was added first. Only event dates that these deliveries
    can hold are read from the register.
    """
    rows = usage.where(F.col("batch_date").between(F.lit(first), F.lit(last)))
    rows, key = gathered_by_day(filter_lateness(with_event_date(rows)))
    rows = with_event_date(first_delivery_per_key(rows, key))
    register.add(rows, F.col("date").between(F.lit(first - _dt.timedelta(days=LATENESS_DAYS)), F.lit(last)))


def first_deliveries(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Every accepted event with the delivery and file that brought it first.

    All deliveries but the newest are loaded at once, as for a new register,
    and the newest is then added as a daily load would. The register gets
    ``buckets`` for its size, and at least 8, unless their number is given.
    """
    usage = load(spark, data_dir, USAGE_EVENTS)
    oldest, newest, rows = usage.agg(F.min("batch_date"), F.max("batch_date"), F.count(F.lit(1))).first()
    buckets = buckets or max(8, rows // ROWS_PER_BUCKET)
    path = new_work_dir(spark, "event_register")
    register = KeyedTable(path.rsplit("/", 1)[-1].replace("-", "_"), path, COLUMNS, "date", buckets)
    register.declare(spark)
    if newest is not None:
        if oldest < newest:
            register_events(usage, register, oldest, newest - _dt.timedelta(days=1))
        register_events(usage, register, newest, newest)
    return spark.table(register.name)


FIRST_DELIVERIES_SQL = """
SELECT user_id, event_id, timestamp, product_code, CAST(timestamp AS DATE) AS date,
       MIN(batch_date) AS first_batch_date, ARG_MIN(file_name, (batch_date, file_name)) AS first_file
FROM usage_events
WHERE CAST(timestamp AS DATE) BETWEEN batch_date - INTERVAL 5 DAY AND batch_date
GROUP BY user_id, event_id, timestamp, product_code
"""
