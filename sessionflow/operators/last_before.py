"""Join each row with the latest earlier event of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import epoch_micros
from sessionflow.model import SESSION_KEYS

SLOT_SECONDS = 3600

_SLOT, _TIME, _EVENT, _ROW = "_sf_slot", "_sf_time", "_sf_event", "_sf_row"


def _present(columns: Sequence[str]) -> Column:
    return F.expr(" and ".join(f"`{c}` is not null" for c in columns))


def last_event_before(
    rows: DataFrame,
    events: DataFrame,
    values: Sequence[str],
    keys: Sequence[str] = SESSION_KEYS,
    ts: str = "timestamp",
    out: str = "last_event",
    slot_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """``rows`` with ``out``: time and ``values`` of the latest event of the same ``keys`` before them, or NULL.

    Earlier means strictly earlier, to the microsecond. Of several events at that
    time the one with the greatest values counts; repeated events change nothing.
    Rows are neither lost nor doubled, and have no event if a key or their time is
    NULL.

    Time is cut into slots. Each slot takes over the last event of all slots before
    it as one more row, found from one row per slot. So only rows of one key and
    slot are ordered together, however busy the key is.
    """
    keys = list(keys)
    time = epoch_micros(ts)
    slot = F.floor(time / F.lit(slot_seconds * 1_000_000))
    event = F.struct(F.col(ts).alias(ts), *values)
    known = events.where(_present([*keys, ts])).select(*keys, slot.alias(_SLOT), time.alias(_TIME), event.alias(_EVENT))
    every = rows.withColumns({_SLOT: slot, _TIME: time, _ROW: F.struct(*rows.columns)}).select(*keys, _SLOT, _TIME, _ROW)
    timed = every.where(_present([*keys, _TIME]))

    slots = known.select(*keys, _SLOT, _EVENT).unionByName(timed.select(*keys, _SLOT).distinct(), allowMissingColumns=True)
    slots = slots.groupBy(*keys, _SLOT).agg(F.max(_EVENT).alias(_EVENT))
    earlier = Window.partitionBy(*keys).orderBy(_SLOT).rowsBetween(Window.unboundedPreceding, -1)
    taken = slots.select(*keys, _SLOT, F.max(_EVENT).over(earlier).alias(_EVENT)).where(F.col(_EVENT).isNotNull())
    taken = taken.withColumn(_TIME, epoch_micros(F.col(_EVENT)[ts]))

    before = Window.partitionBy(*keys, _SLOT).orderBy(_TIME).rangeBetween(Window.unboundedPreceding, -1)
    found = timed.unionByName(known, allowMissingColumns=True).unionByName(taken, allowMissingColumns=True)
    found = found.withColumn(out, F.max(_EVENT).over(before)).where(F.col(_ROW).isNotNull()).select(f"{_ROW}.*", out)
    rest = every.where(~_present([*keys, _TIME])).select(f"{_ROW}.*")
    return found.unionByName(rest, allowMissingColumns=True)
