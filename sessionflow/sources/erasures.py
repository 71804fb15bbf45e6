"""The list of erased users of a warehouse, which every load leaves out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "user_id string"


def _path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/erased_users"


def remember_erased(spark: SparkSession, warehouse: str, ids: Iterable[str]) -> None:
    """Add ids to the list."""
    spark.createDataFrame([(i,) for i in ids], _SCHEMA).coalesce(1).write.mode("append").parquet(_path(warehouse))


def erased_ids(spark: SparkSession, warehouse: str) -> list[str]:
    """All ids on the list. It holds users who asked to be erased, so it fits on the driver."""
    try:
        rows = spark.read.schema(_SCHEMA).parquet(_path(warehouse)).distinct().collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []
    return sorted(r[0] for r in rows)


def names_user(ids: Iterable[str], user: str = "user_id") -> Column:
    """Whether a user id contains one of ``ids``, in any letter case; false for NULL.

    Every part of the text that is as long as an id is looked up in the list, so
    the list may be long.
    """
    by_length = defaultdict(set)
    for i in ids:
        if not i:
            raise ValueError("an empty id would name every user")
        by_length[len(i)].add(i.lower())
    text = F.lower(user)

    def has_part(n: int, known: list[str]) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - (n - 1))
        part = F.exists(starts, lambda i: F.substr(text, i, F.lit(n)).isin(known))
        return F.when(F.length(text) >= n, part).otherwise(False)

    found = F.lit(False)
    for n, known in by_length.items():
        found = found | has_part(n, sorted(known))
    return found


def without_erased(events: DataFrame, warehouse: str) -> DataFrame:
    """``events`` without those of erased users."""
    ids = erased_ids(events.sparkSession, warehouse)
    return events.where(~names_user(ids)) if ids else events
