"""Data model: schemas, constants and the run window of the event tables.

Three layers hold the events:

* **bronze** - every delivered event with lineage, partitioned by arrival day
  (``_ingest_date``);
* **silver** - the distinct user actions, partitioned by event day (``date``);
* **gold** - silver plus ``session_id``, partitioned by event day.

The natural key of an event is ``(user_id, event_id, timestamp, product_code)``.
``event_id`` is an event *kind*, not a unique id.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Event kinds that count as user actions; the other known kinds are system events.
USER_ACTION_KINDS = ("a", "b", "c")
# Every event kind the source schema allows.
KNOWN_KINDS = ("a", "b", "c", "d", "e", "f")
# Product codes the source schema allows.
PRODUCT_CODES = ("VS", "IJ", "PC")

# A session ends after more than this many whole seconds without an action.
SESSION_GAP_SECONDS = 300
# A delivery accepts events dated up to this many days before its own day.
LATENESS_DAYS = 5

NATURAL_KEY = ("user_id", "event_id", "timestamp", "product_code")
SESSION_KEYS = ("user_id", "product_code")
LINEAGE = ("_ingest_date", "_source_file", "_ingest_ts")

# Columns of a delivered file.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("product_code", T.StringType()),
    ]
)

# Bronze and silver share one layout; only their partition column differs.
BRONZE_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields)
    + [
        T.StructField("date", T.DateType()),
        T.StructField("_source_file", T.StringType(), False),
        T.StructField("_ingest_ts", T.TimestampType(), False),
        T.StructField("_ingest_date", T.DateType(), False),
    ]
)
SILVER_SCHEMA = BRONZE_SCHEMA

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("event_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("product_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("session_id", T.StringType(), False),
        T.StructField("_source_file", T.StringType(), False),
        T.StructField("_ingest_ts", T.TimestampType(), False),
        T.StructField("_ingest_date", T.DateType(), False),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A layer table: where it lives under the warehouse, its schema and partition column."""

    name: str
    schema: T.StructType
    partition_by: str

    def path(self, warehouse: str) -> str:
        return f"{warehouse.rstrip('/')}/{self.name}/events"


BRONZE = TableSpec("bronze", BRONZE_SCHEMA, "_ingest_date")
SILVER = TableSpec("silver", SILVER_SCHEMA, "date")
GOLD = TableSpec("gold", GOLD_SCHEMA, "date")
LAYERS = {t.name: t for t in (BRONZE, SILVER, GOLD)}


def parse_date(value) -> _dt.date | None:
    """Turn ``None``, ``"auto"``, ``"YYYY-MM-DD"`` or a date into a ``date`` or ``None``."""
    if value is None or value == "auto" or value == "":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunWindow:
    """Inclusive event-date bounds of a run plus the delivery day it loads.

    Either bound may be ``None``; a bound that is given applies on its own.
    Reversed bounds are rejected.
    """

    start: _dt.date | None = None
    end: _dt.date | None = None
    as_of: _dt.date | None = None

    def __post_init__(self):
        if self.start is not None and self.end is not None and self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    @classmethod
    def of(cls, start=None, end=None, as_of=None) -> "RunWindow":
        return cls(parse_date(start), parse_date(end), parse_date(as_of))

    @classmethod
    def for_delivery(cls, as_of, lateness_days: int = LATENESS_DAYS, start=None, end=None):
        """The default window of a daily run: ``as_of - lateness_days .. as_of``.

        Explicit bounds win over the defaults.
        """
        day = parse_date(as_of)
        if day is None:
            return cls.of(start, end, None)
        lo = parse_date(start) or day - _dt.timedelta(days=lateness_days)
        hi = parse_date(end) or day
        return cls(lo, hi, day)

    def days(self) -> list[_dt.date]:
        if self.start is None or self.end is None:
            raise ValueError("an open window has no finite list of days")
        n = (self.end - self.start).days
        return [self.start + _dt.timedelta(days=i) for i in range(n + 1)]
