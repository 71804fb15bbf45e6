"""Approximate counts for sizing and monitoring: daily active users, distinct events, heavy users.

HyperLogLog++ (``approx_count_distinct``) and Misra-Gries summaries keep a
fixed-size sketch per task and merge sketches, so memory does not grow with
the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import event_date, key_struct
from sessionflow.operators.filters import filter_user_actions
from sessionflow.operators.heavy_hitters import frequent_values
from sessionflow.sources.tables import USAGE_EVENTS, load

# Relative standard deviation of the HyperLogLog++ sketches: 1% gives about 2% at 95%.
DEFAULT_RSD = 0.01


def active_users_estimate(usage: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct users with a user action per (event date, product)."""
    actions = filter_user_actions(usage).where(F.col("timestamp").isNotNull())
    return actions.groupBy(event_date("timestamp").alias("date"), "product_code").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_estimate")
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event date and product, within a few percent."""
    return active_users_estimate(load(spark, data_dir, USAGE_EVENTS))


def distinct_keys_estimate(usage: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Rows and estimated distinct natural keys (NULL parts included) per delivery day."""
    return usage.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key_struct(), rsd).alias("keys_estimate"),
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per delivery day, to size deduplication."""
    return distinct_keys_estimate(load(spark, data_dir, USAGE_EVENTS))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Users sending the most raw events, found in one pass with bounded memory."""
    usage = load(spark, data_dir, USAGE_EVENTS)
    return frequent_values(usage, "user_id", min_share, capacity)
