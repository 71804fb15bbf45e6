"""Repeatable synthetic deliveries, generated by Spark.

A delivery for day ``D`` holds events of ``D`` and of 1 to ``max_late_days``
earlier days, ``min_rows``..``max_rows`` events per day, spread uniformly over
``users`` pseudonymous users, the six event kinds and the three products, at
whole seconds between 12:00:00 and 12:45:00. Every random choice is a hash of
the seed and the row's position, so the same arguments give the same rows on
any cluster, and the rows are produced by executors (``range`` + ``explode``),
never on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import pseudonymize
from sessionflow.model import KNOWN_KINDS, PRODUCT_CODES, parse_date
from sessionflow.sources.deliveries import write_delivery

# The event window of a generated day: 12:00:00 plus 0..2700 seconds.
NOON_SECONDS = 12 * 3600
WINDOW_SECONDS = 45 * 60


def _pick(seed: int, n: int, *parts) -> Column:
    """A repeatable choice in ``0..n-1`` from the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(n))


def _choose(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def delivery_events(
    spark: SparkSession,
    as_of,
    seed: int = 0,
    users: int = 100,
    min_rows: int = 100,
    max_rows: int = 300,
    max_late_days: int = 5,
) -> DataFrame:
    """Events of one generated delivery, in the source schema."""
    day = parse_date(as_of)
    day_seed = F.lit(day.toordinal())
    late_days = _pick(seed, max_late_days, day_seed, F.lit("late")) + 1
    days = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(0), late_days.cast("int"))).alias("back"))
        .select(F.date_sub(F.lit(day), F.col("back")).alias("event_day"))
    )
    per_day = days.withColumn(
        "n", (_pick(seed, max_rows - min_rows + 1, day_seed, F.col("event_day")) + min_rows).cast("int")
    )
    rows = per_day.select("event_day", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    pos = [day_seed, F.col("event_day"), F.col("i")]
    second = _pick(seed, WINDOW_SECONDS + 1, *pos, F.lit("t"))
    return rows.select(
        pseudonymize(_pick(seed, users, *pos, F.lit("u"))).alias("user_id"),
        _choose(KNOWN_KINDS, _pick(seed, len(KNOWN_KINDS), *pos, F.lit("k"))).alias("event_id"),
        F.timestamp_add(
            "SECOND", F.lit(NOON_SECONDS) + second, F.col("event_day").cast("timestamp_ntz")
        ).alias("timestamp"),
        _choose(PRODUCT_CODES, _pick(seed, len(PRODUCT_CODES), *pos, F.lit("p"))).alias("product_code"),
    )


def generate_deliveries(
    spark: SparkSession,
    source_dir: str,
    start,
    end,
    seed: int = 0,
    **kwargs,
) -> list[str]:
    """Write one generated delivery per day from ``start`` to ``end``; returns the folders."""
    lo, hi = parse_date(start), parse_date(end)
    folders = []
    for i in range((hi - lo).days + 1):
        day = lo + _dt.timedelta(days=i)
        folders.append(write_delivery(delivery_events(spark, day, seed, **kwargs), source_dir, day))
    return folders
