"""Sessionization: label each action with the start of its session.

A session is a maximal run of actions of one ``(user_id, product_code)`` whose
consecutive gaps are at most ``gap`` time units. The gap is measured from the
previous action, not from the session start, and a session has no maximum
length.

The obvious plan, one window partitioned by ``(user_id, product_code)``, sorts
every action of one account in one task; a single automated client can hold a
large share of all rows. :func:`session_starts` avoids any window over the
actions themselves:

1. Time is cut into slots of width ``gap``. Two actions in one slot are at
   most ``gap`` apart, so a slot never contains a session boundary except
   before its first action: every action of a slot belongs to the same
   session.
2. A partially aggregated group-by reduces the actions to one row per
   ``(key, slot)`` with the slot's first and last time. A slot starts a new
   session when its first time is more than ``gap`` after the previous
   non-empty slot's last time; a running maximum over the slots of a key
   carries the start forward. That window sees one row per non-empty slot,
   bounded by the key's time span divided by the gap, not by its row count.
3. The slot starts join back on ``(key, slot)``, which spreads a busy key over
   as many tasks as it has slots.

The result is identical to the single-window definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import epoch_micros, epoch_seconds, session_id
from sessionflow.model import SESSION_GAP_SECONDS, SESSION_KEYS

# Bucket width of the gap histogram's per-key pass (one hour of seconds).
DEFAULT_BUCKET_SECONDS = 3600

_SLOT = "_sf_slot"
_LO = "_sf_lo"
_HI = "_sf_hi"
_HINT = "_sf_slot_hint"
_MARK = "_sf_mark"


def session_starts(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] = SESSION_KEYS,
    gap: int = SESSION_GAP_SECONDS,
    start_hint: str | None = None,
    out: str = "session_start",
    keep_unlabelled: bool = False,
    with_copies: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the session start of each row, in the unit of ``time_col``.

    ``time_col`` is a ``long`` (whole seconds, microseconds, ...) and ``gap``
    uses the same unit. Two consecutive actions belong to one session when
    their difference is at most ``gap``. Rows with the same time share a
    session. A row with a NULL key column or time has no session: it is not
    returned, or returned with a NULL ``out`` when ``keep_unlabelled`` is set
    (callers may also split such rows off first with
    :func:`rows_without_session`).

    ``start_hint`` optionally names a column that, on a row that starts a
    session, replaces the row's own time as the session start. Incremental
    relabelling uses it to continue a session that began before the rows in
    hand; such rows must be the earliest of their key, and a hint must not be
    later than its row's time.

    ``with_copies`` optionally gives the rows of ``df`` as they were before
    copies were removed. Copies do not change where a session starts, so the
    starts are then found without removing them a second time.
    """
    keys = list(keys)
    t = F.col(time_col)
    width = max(int(gap), 1)
    present = None
    for c in keys + [time_col]:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    rows = df.withColumn(_SLOT, F.floor(t / F.lit(width)))
    if not keep_unlabelled:
        rows = rows.where(present)

    hint = F.min(F.col(start_hint)) if start_hint else F.lit(None).cast("long")
    timed = rows if with_copies is None else with_copies.withColumn(_SLOT, F.floor(t / F.lit(width)))
    slots = timed.where(present).groupBy(*keys, _SLOT).agg(F.min(t).alias(_LO), F.max(t).alias(_HI), hint.alias(_HINT))
    w = Window.partitionBy(*keys).orderBy(_SLOT)
    prev_hi = F.lag(_HI).over(w)
    slots = slots.withColumn(
        _MARK,
        F.when(prev_hi.isNull() | (F.col(_LO) - prev_hi > F.lit(gap)), F.coalesce(F.col(_HINT), F.col(_LO))),
    )
    slots = slots.select(
        *keys,
        _SLOT,
        F.max(_MARK).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(out),
    )
    how = "left" if keep_unlabelled else "inner"
    return rows.join(slots, on=keys + [_SLOT], how=how).drop(_SLOT)


def rows_without_session(df: DataFrame, keys: Sequence[str] = SESSION_KEYS, ts: str = "timestamp") -> DataFrame:
    """Rows that cannot be sessionized: a NULL key column or time."""
    missing = None
    for c in list(keys) + [ts]:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return df.where(missing)


def sessionize(
    df: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    ts: str = "timestamp",
    gap_seconds: int = SESSION_GAP_SECONDS,
    start_hint: str | None = None,
    id_col: str = "session_id",
    keep_start: bool = False,
    keep_unlabelled: bool = False,
    with_copies: DataFrame | None = None,
) -> DataFrame:
    """Label each row with ``session_id = user#product#start`` on whole seconds.

    Times are cut to whole seconds before subtracting, so 12:05:00.0 to
    12:10:00.9 is a gap of 300 and continues the session, while 301 starts a
    new one. Sessions cross midnight freely. Every input row with a user,
    product and time is kept (with ``keep_unlabelled`` also the others, with a
    NULL id); the caller removes duplicate keys beforehand if it wants one row
    per event, and may pass the rows before that as ``with_copies``.
    """
    s = "_sf_s"
    labelled = session_starts(
        df.withColumn(s, epoch_seconds(ts)),
        s,
        keys=keys,
        gap=gap_seconds,
        start_hint=start_hint,
        out="session_start",
        keep_unlabelled=keep_unlabelled,
        with_copies=None if with_copies is None else with_copies.withColumn(s, epoch_seconds(ts)),
    )
    k_user, k_product = list(keys)[:2] if len(keys) >= 2 else (keys[0], keys[0])
    labelled = labelled.withColumn(id_col, session_id(k_user, k_product, "session_start"))
    cols = [c for c in df.columns if c != id_col] + [id_col]
    if keep_start:
        cols += ["session_start", s]
    return labelled.select(*cols)


def exact_time_windows(
    df: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    ts: str = "timestamp",
    gap_seconds: int = SESSION_GAP_SECONDS,
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Gap windows on exact (microsecond) times, one row per window.

    Consecutive rows join a window when they differ by at most ``gap_seconds``
    exactly, so 300.9 s splits. ``window_end`` is the last time plus the gap,
    as in Spark's ``session_window``. Of rows that agree in ``keys``, ``ts`` and
    the columns ``distinct``, if any are named, one counts. The rows are shuffled
    once, by slot of time; everything after that works on slots.
    """
    keys, gap = list(keys), F.lit(gap_seconds * 1_000_000)
    rows = df.where(F.expr(" and ".join(f"`{c}` is not null" for c in [*keys, ts])))
    rows = rows.select(*keys, ts, *distinct, F.floor(epoch_micros(ts) / gap).alias(_SLOT))
    if distinct:
        rows = rows.repartition(*keys, _SLOT).dropDuplicates([*keys, _SLOT, ts, *distinct])
    slots = rows.groupBy(*keys, _SLOT).agg(F.min(ts).alias(_LO), F.max(ts).alias(_HI), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy(_SLOT)
    before = epoch_micros(F.lag(_HI).over(w))
    begins = before.isNull() | (epoch_micros(_LO) - before > gap)
    starts = F.max(_MARK).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windows = slots.withColumn(_MARK, F.when(begins, F.col(_LO))).withColumn("window_start", starts)
    return windows.groupBy(*keys, "window_start").agg(
        (F.max(_HI) + F.make_interval(secs=F.lit(gap_seconds))).alias("window_end"), F.sum("n").alias("actions")
    )


def session_slots(actions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, **more: Column) -> DataFrame:
    """One row per user, product and gap-wide slot of time, with the session it belongs to.

    Columns: ``user_id``, ``product_code``, ``first`` and ``last`` (structs of
    ``timestamp`` and ``event_id``), ``actions`` without repeated keys,
    ``first_second``, ``last_second`` and ``start``, the session's first whole
    second. The events are shuffled once, by slot; everything after that works
    on slots. Rows without a user, product or time are left out. ``more`` are
    further aggregates of a slot's distinct actions, by name.
    """
    width = F.lit(max(int(gap_seconds), 1))
    rows = actions.where("user_id is not null and product_code is not null and timestamp is not null").select(
        *SESSION_KEYS, "event_id", "timestamp", F.floor(epoch_seconds("timestamp") / width).alias(_SLOT)
    )
    place = F.struct("timestamp", "event_id")
    slots = (
        rows.repartition(*SESSION_KEYS, _SLOT)
        .dropDuplicates([*SESSION_KEYS, _SLOT, "event_id", "timestamp"])
        .groupBy(*SESSION_KEYS, _SLOT)
        .agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("actions"),
            *(column.alias(name) for name, column in more.items()),
        )
        .withColumn("first_second", epoch_seconds("first.timestamp"))
        .withColumn("last_second", epoch_seconds("last.timestamp"))
    )
    w = Window.partitionBy(*SESSION_KEYS).orderBy(_SLOT)
    before = F.lag("last_second").over(w)
    begins = before.isNull() | (F.col("first_second") - before > F.lit(gap_seconds))
    return slots.withColumn(_MARK, F.when(begins, F.col("first_second"))).select(
        *SESSION_KEYS, "first", "last", "actions", *more, "first_second", "last_second",
        F.max(_MARK).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("start"),
    )


def session_summary(slots: DataFrame) -> DataFrame:
    """One row per session from its :func:`session_slots`: id, times, whole seconds between them, actions."""
    return (
        slots.groupBy(*SESSION_KEYS, "start")
        .agg(
            F.min("first.timestamp").alias("session_start"),
            F.max("last.timestamp").alias("session_end"),
            (F.max("last_second") - F.min("first_second")).alias("duration_seconds"),
            F.sum("actions").alias("actions"),
        )
        .select(
            *SESSION_KEYS, session_id("user_id", "product_code", "start").alias("session_id"),
            "session_start", "session_end", "duration_seconds", "actions",
        )
    )


def consecutive_gaps(
    df: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``(gap_seconds, pairs)``: gaps in whole seconds between each row and the previous row of its key.

    Rows are ordered by whole epoch seconds; equal seconds give a gap of 0. The
    first row of a key has no gap. A gap may be listed several times, so add up
    ``pairs``. Rows are counted per second first, so a task orders at most
    ``bucket_seconds`` rows of a key together, however busy it is; another pass
    over one row per bucket finds the gaps between buckets.
    """
    keys = list(keys)
    s = "_sf_s"
    bucket = "_sf_bucket"
    seconds = (
        df.select(*keys, epoch_seconds(ts).alias(s))
        .groupBy(*keys, s)
        .agg(F.count(F.lit(1)).alias("_sf_rows"))
        .withColumn(bucket, F.floor(F.col(s) / F.lit(bucket_seconds)))
    )
    w = Window.partitionBy(*keys, bucket).orderBy(s)
    since = F.struct(F.col("_sf_gap").alias("gap_seconds"), F.lit(1).cast("long").alias("pairs"))
    same = F.struct(F.lit(0).cast("long").alias("gap_seconds"), (F.col("_sf_rows") - 1).alias("pairs"))
    inner = (
        seconds.withColumn("_sf_gap", F.col(s) - F.lag(s).over(w))
        .select(F.inline(F.array(since, same)))
        .where("gap_seconds is not null and pairs > 0")
    )
    edges = seconds.groupBy(*keys, bucket).agg(F.min(s).alias("_lo"), F.max(s).alias("_hi"))
    wk = Window.partitionBy(*keys).orderBy(bucket)
    across = edges.select(
        (F.col("_lo") - F.lag("_hi").over(wk)).alias("gap_seconds"), F.lit(1).cast("long").alias("pairs")
    ).where("gap_seconds is not null")
    return inner.unionByName(across)
