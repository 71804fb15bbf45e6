"""Row filters: event-date ranges, the lateness horizon, arrival days and user actions.

Filters on the derived ``date`` column also bound the raw ``timestamp`` so the
predicate reaches the Parquet scan (row-group statistics), and on tables
partitioned by ``date`` they prune partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.columns import event_date
from sessionflow.model import LATENESS_DAYS, USER_ACTION_KINDS, parse_date


def with_event_date(df: DataFrame, ts: str = "timestamp", out: str = "date") -> DataFrame:
    """Add ``date``, the calendar day of ``timestamp`` (NULL when the time is NULL)."""
    return df.withColumn(out, event_date(ts))


def _ts_bound(day: _dt.date, plus_days: int = 0) -> Column:
    return F.lit(_dt.datetime.combine(day + _dt.timedelta(days=plus_days), _dt.time())).cast(
        "timestamp_ntz"
    )


def date_range_condition(start=None, end=None, date_col: str = "date", ts: str | None = "timestamp"):
    """Inclusive event-date bounds as a predicate; ``None`` when neither bound is given.

    A bound given alone applies alone. Reversed bounds are rejected. When
    ``ts`` names the raw time column, it is bounded as well (``ts >= start``,
    ``ts < end + 1 day``) so the scan can skip row groups.
    """
    lo, hi = parse_date(start), parse_date(end)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"start date {lo} is after end date {hi}")
    cond = None

    def _and(a, b):
        return b if a is None else a & b

    if lo is not None:
        cond = _and(cond, F.col(date_col) >= F.lit(lo))
        if ts:
            cond = _and(cond, F.col(ts) >= _ts_bound(lo))
    if hi is not None:
        cond = _and(cond, F.col(date_col) <= F.lit(hi))
        if ts:
            cond = _and(cond, F.col(ts) < _ts_bound(hi, 1))
    return cond


def filter_date_range(df: DataFrame, start=None, end=None, date_col="date", ts="timestamp") -> DataFrame:
    """Keep rows whose event date lies within the inclusive bounds; NULL dates drop out."""
    cond = date_range_condition(start, end, date_col, ts if ts in df.columns else None)
    return df if cond is None else df.where(cond)


def lateness_condition(
    delivery_day, date_col: str = "date", days: int = LATENESS_DAYS
) -> Column:
    """``delivery_day - days <= date <= delivery_day``; ``delivery_day`` may be a column."""
    d = F.col(delivery_day) if isinstance(delivery_day, str) else delivery_day
    if isinstance(delivery_day, (_dt.date,)):
        d = F.lit(delivery_day)
    return F.col(date_col).between(F.date_sub(d, days), d)


def filter_lateness(
    df: DataFrame, delivery_col: str = "batch_date", date_col: str = "date", days: int = LATENESS_DAYS
) -> DataFrame:
    """Keep rows dated within the lateness horizon of their own delivery day.

    Older rows, rows dated after their delivery and rows without a time are
    dropped. Copies are kept.
    """
    return df.where(lateness_condition(delivery_col, date_col, days))


def filter_arrival_day(df: DataFrame, as_of, col: str = "_ingest_date") -> DataFrame:
    """Keep rows first ingested on ``as_of``; prunes ``_ingest_date`` partitions."""
    day = parse_date(as_of)
    return df if day is None else df.where(F.col(col) == F.lit(day))


def filter_user_actions(
    df: DataFrame, kinds: Sequence[str] = USER_ACTION_KINDS, col: str = "event_id"
) -> DataFrame:
    """Keep events whose kind equals one of ``kinds`` exactly; NULL and other text drop out."""
    return df.where(F.col(col).isin(*kinds))
