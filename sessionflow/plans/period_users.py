"""Active users of any period, estimated from small daily summaries.

A summary is a HyperLogLog sketch of the users of one product on one date. Sketches
can be merged, so any dates together need no events. The summaries of a new
delivery are merged into those of the dates it touches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.operators.filters import filter_user_actions
from sessionflow.plans.activity_reports import accepted_events
from sessionflow.sources.tables import USAGE_EVENTS, load
from sessionflow.sources.workspace import new_work_dir

# 2 ** 14 counters keep the standard error under one per cent; a sketch of few users is much smaller.
SKETCH_BITS = 14
_SUMMARY = "product_code string, users binary, date date"


def daily_summaries(actions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One sketch of the users per product and date; actions without a user or product are left out."""
    known = actions.where("user_id is not null and product_code is not null and date is not null")
    return known.groupBy("product_code", "date").agg(F.hll_sketch_agg("user_id", bits).alias("users"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none if nothing was stored yet."""
    try:
        return spark.read.schema(_SUMMARY).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], _SUMMARY)


def add_to_summaries(actions: DataFrame, path: str, bits: int = SKETCH_BITS) -> None:
    """Merge new actions into the stored summaries of their dates; other dates and older events are not read.

    Adding the same actions again changes no estimate.
    """
    new = daily_summaries(actions, bits)
    # A calendar-sized list.
    dates = [r[0] for r in new.select("date").distinct().collect()]
    old = read_summaries(actions.sparkSession, path).where(F.col("date").isin(dates))
    merged = new.unionByName(old).groupBy("product_code", "date").agg(F.hll_union_agg("users").alias("users"))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(path)


def users_of_periods(summaries: DataFrame) -> DataFrame:
    """``users_estimate`` for every product and every period between two dates on which it was used.

    Periods with the same start grow day by day, so each merges one sketch more.
    """
    ends = summaries.select("product_code", F.col("date").alias("end_date"), "users")
    periods = summaries.select("product_code", F.col("date").alias("start_date")).join(ends, "product_code").where("start_date <= end_date")
    so_far = Window.partitionBy("product_code", "start_date").orderBy("end_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = periods.withColumn("users", F.hll_union_agg("users").over(so_far))
    return merged.select("product_code", "start_date", "end_date", F.hll_sketch_estimate("users").alias("users_estimate"))


def active_users_any_period(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Store a summary per date and product and estimate the active users of every period from them.

    They go to ``summary_dir``, or else to a new scratch folder.
    """
    summary_dir = summary_dir or new_work_dir(spark, "daily-users")
    add_to_summaries(filter_user_actions(accepted_events(load(spark, data_dir, USAGE_EVENTS))), summary_dir)
    return users_of_periods(read_summaries(spark, summary_dir))
