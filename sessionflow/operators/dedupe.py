"""Deduplication and key counting on the natural event key.

Every operator here is a hash aggregate with a partial (map-side) phase, so a
key repeated many times is combined before the shuffle and never gathers all
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.model import LINEAGE, NATURAL_KEY


def distinct_by_key(
    df: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    order: Sequence[str] = LINEAGE,
) -> DataFrame:
    """One row per key (NULL parts group together), keeping the row with the smallest ``order``.

    With the default order the earliest delivery's lineage wins: smallest
    ``_ingest_date``, then smallest ``_source_file``. The winning row is picked
    with ``min(struct(order..., rest...))`` - a single aggregate that Spark
    combines map-side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    pick = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_sf_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_sf_pick.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )


def dealt_by_day(df: DataFrame, keys: Sequence[str] = NATURAL_KEY, day: str = "date") -> tuple[DataFrame, list[str]]:
    """Shuffle rows once, so that those with equal keys lie in one task and a task holds few event days.

    ``day`` follows from the key. Also returns the columns to group by after that:
    the key, and what the rows were dealt out by, so that Spark does not shuffle them
    again. The result can be written by day or by arrival without gathering it.

    Rows go by day and the first part of the key, the account. Where an account's rows
    follow each other, as in the layer tables, its long id then hardly adds to the
    shuffle; a busy account is spread over its days.
    """
    rows = df.withColumn("_sf_place", F.pmod(F.hash(keys[0]), F.lit(4096)))
    return rows.repartitionByRange(day, "_sf_place"), [day, "_sf_place", *keys]


def gathered_by_day(df: DataFrame, keys: Sequence[str] = NATURAL_KEY, ts: str = "timestamp") -> tuple[DataFrame, list[str]]:
    """Shuffle rows once by event day and group of accounts, so that rows with equal keys lie in one task.

    As :func:`dealt_by_day`, for rows that are only counted afterwards: their days
    need not lie apart, so the rows are not read first to find out where to cut.
    Also returns the columns to group by after that.

    The rows take little space in the shuffle and much more in memory, so they keep
    all of the session's shuffle partitions, which Spark would otherwise join by
    their size in the shuffle.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumns({"_sf_day": F.to_date(ts), "_sf_place": F.pmod(F.hash(keys[0]), F.lit(4096))})
    return rows.repartition(tasks, "_sf_day", "_sf_place"), ["_sf_day", "_sf_place", *keys]


def key_multiplicity(df: DataFrame, keys: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Rows per natural key; the counts add up to the table's row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(
    df: DataFrame, keys: Sequence[str] = NATURAL_KEY, delivery_col: str = "batch_date"
) -> DataFrame:
    """Keys held by two or more rows, with their row count and distinct deliveries."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(delivery_col).alias("deliveries"))
        .where(F.col("n") > 1)
    )


def first_delivery_per_key(
    df: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    delivery_col: str = "batch_date",
    file_col: str = "file_name",
) -> DataFrame:
    """One row per key with its first delivery day, the first file of that day and the copies."""
    agg = df.groupBy(*keys).agg(
        F.min(F.struct(F.col(delivery_col), F.col(file_col))).alias("_sf_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        *keys,
        F.col("_sf_first").getField(delivery_col).alias("first_batch_date"),
        F.col("_sf_first").getField(file_col).alias("first_file"),
        "copies",
    )


def redeliveries(
    df: DataFrame, keys: Sequence[str] = NATURAL_KEY, delivery_col: str = "batch_date"
) -> DataFrame:
    """Keys found in two or more deliveries, with first and last delivery and all copies."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min(delivery_col).alias("first_delivery"),
            F.max(delivery_col).alias("last_delivery"),
            F.count_distinct(delivery_col).alias("deliveries"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("deliveries") >= 2)
    )
