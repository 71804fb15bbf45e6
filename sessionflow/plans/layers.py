"""The layer jobs: deliveries to bronze, bronze to silver, silver to gold, and the daily run.

* :func:`ingest` loads one delivery (or every delivery folder) into bronze with
  lineage, keeping events dated within the run window and inserting only rows
  whose natural key is not yet in bronze.
* :func:`bronze_to_silver` keeps the distinct user actions of one arrival day
  (or of all of bronze) and inserts keys silver does not have yet.
* :func:`silver_to_gold` labels actions with session ids. The default
  ``replace`` mode keeps gold equal to a full sessionization of silver by
  recomputing the days from the window start onward, continuing sessions that
  began just before it. ``insert_only`` mode reproduces the older loader: it
  relabels only the window's days and inserts (key, id) pairs it has not seen,
  so an event whose session changed is stored twice.
* :func:`daily_run` runs the three in order for one delivery day, and
  :func:`daily_runs` catches up with several deliveries.

Target tables are narrowed to the run window before every anti join, so a
daily run touches six days of each table, not the whole history.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import epoch_seconds, session_id, session_start_of_id
from sessionflow.model import (
    BRONZE,
    GOLD,
    LATENESS_DAYS,
    NATURAL_KEY,
    SESSION_GAP_SECONDS,
    SESSION_KEYS,
    SILVER,
    USER_ACTION_KINDS,
    RunWindow,
    parse_date,
)
from sessionflow.operators.dedupe import dealt_by_day, distinct_by_key, gathered_by_day
from sessionflow.operators.filters import filter_arrival_day, filter_date_range, filter_lateness, filter_user_actions
from sessionflow.operators.merge import rows_absent_from
from sessionflow.operators.sessions import rows_without_session, sessionize
from sessionflow.sources import tables
from sessionflow.sources.deliveries import (
    MissingDeliveryError,
    ingest_time,
    read_all_deliveries,
    read_deliveries,
    read_delivery,
)
from sessionflow.sources.erasures import without_erased

REPLACE = "replace"
INSERT_ONLY = "insert_only"

# Deliveries of a backlog that are loaded together.
DAYS_AT_ONCE = 31


def _window(start, end, as_of, lateness_days: int) -> RunWindow:
    if parse_date(as_of) is not None:
        return RunWindow.for_delivery(as_of, lateness_days, start, end)
    return RunWindow.of(start, end, None)


def ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    start=None,
    end=None,
    as_of=None,
    lateness_days: int = LATENESS_DAYS,
    null_safe: bool = True,
    now: _dt.datetime | None = None,
) -> None:
    """Load deliveries into bronze, skipping events already loaded.

    With ``as_of`` the delivery ``batch_<as_of>`` is read (a missing delivery
    is an error) and events dated ``as_of - lateness_days .. as_of`` are kept
    unless explicit bounds are given; ``_ingest_ts`` is midnight of ``as_of``.
    Without ``as_of`` every delivery folder is scanned recursively, only the
    bounds that are given apply, and ``_ingest_ts`` is the load instant.
    Copies inside one run all stay; a rerun adds nothing. Rows are only ever
    added: a rerun of a delivery also completes a write that was cut off
    half-way, by adding as many copies of each row as are still missing.
    Events of erased users are left out.
    """
    win = _window(start, end, as_of, lateness_days)
    if win.as_of is not None:
        batch = read_delivery(spark, source_dir, win.as_of, now)
    else:
        batch = read_all_deliveries(spark, source_dir, now)
    batch = without_erased(filter_date_range(batch, win.start, win.end), warehouse)
    target = filter_date_range(tables.read_table(spark, BRONZE, warehouse), win.start, win.end)
    if win.as_of is None:
        tables.append(rows_absent_from(batch, target, NATURAL_KEY, null_safe), BRONZE, warehouse)
        return
    # What this delivery has written before carries its midnight as load time. It counts row
    # by row, so that copies inside the delivery all stay; everything else counts by key.
    own = (F.col("_ingest_date") == F.lit(win.as_of)) & (F.col("_ingest_ts") == ingest_time(win.as_of))
    absent = rows_absent_from(batch, target.where(~own), NATURAL_KEY, null_safe)
    written = target.where(own).select(*absent.columns)
    # A delivery that comes for the first time has nothing to compare with; only its own partition is looked at.
    if written.limit(1).collect():
        absent = absent.exceptAll(written)
    tables.append(absent, BRONZE, warehouse)


def ingest_deliveries(
    spark: SparkSession, source_dir: str, warehouse: str, days: Iterable[_dt.date], lateness_days: int = LATENESS_DAYS
) -> list[_dt.date]:
    """Load several deliveries into bronze at once, up to the first one that is missing; returns the days loaded.

    The table ends as after an :func:`ingest` run for each day in ascending
    order: an event belongs to the earliest delivery that brought it in time, with
    all copies of that delivery, and loading the same days again adds nothing.
    """
    days, batch = read_deliveries(spark, source_dir, days)
    if batch is None:
        return days
    first = days[0] - _dt.timedelta(days=lateness_days)
    batch = without_erased(filter_lateness(batch, "_ingest_date", days=lateness_days), warehouse)
    target = filter_date_range(tables.read_table(spark, BRONZE, warehouse), first, days[-1])
    # As for a single day, rows that the same delivery has written before count one by one.
    load = ("_ingest_date", "_ingest_ts")
    absent = rows_absent_from(batch, target, except_same=load)
    absent, key = dealt_by_day(absent)
    earliest = F.min("_ingest_date").over(Window.partitionBy(*key))
    absent = absent.withColumn("_sf_first", earliest).where("_ingest_date = _sf_first").select(*batch.columns)
    own = F.col("_ingest_date").isin(days) & (F.col("_ingest_ts") == F.col("_ingest_date").cast("timestamp"))
    written = target.where(own).select(*absent.columns)
    again = bool(written.limit(1).collect())
    tables.append(absent.exceptAll(written) if again else absent, BRONZE, warehouse, gather=again)
    return days


def bronze_to_silver(
    spark: SparkSession,
    warehouse: str,
    start=None,
    end=None,
    as_of=None,
    kinds=USER_ACTION_KINDS,
    lateness_days: int = LATENESS_DAYS,
    null_safe: bool = True,
) -> None:
    """Insert the distinct user actions of one arrival day (or all of bronze) into silver.

    Rows of an arrival day are read by partition pruning on ``_ingest_date``.
    Each key keeps the row with the smallest ``(_ingest_date, _source_file)``.
    Without ``as_of`` and bounds it reads all of bronze, which recovers days
    whose silver run was skipped.
    """
    win = _window(start, end, as_of, lateness_days)
    bronze = tables.read_table(spark, BRONZE, warehouse)
    bronze = filter_date_range(filter_arrival_day(bronze, win.as_of), win.start, win.end)
    target = filter_date_range(tables.read_table(spark, SILVER, warehouse), win.start, win.end, ts=None)
    absent = rows_absent_from(filter_user_actions(bronze, kinds), target, NATURAL_KEY, null_safe)
    tables.append(distinct_by_key(absent), SILVER, warehouse)


def arrivals_to_silver(
    spark: SparkSession, warehouse: str, days: Iterable[_dt.date], kinds=USER_ACTION_KINDS, lateness_days: int = LATENESS_DAYS
) -> None:
    """Insert the distinct user actions of several arrival days into silver at once.

    The table ends as after a :func:`bronze_to_silver` run for each day in
    ascending order: a key keeps its earliest arrival.
    """
    days = sorted(set(days))
    if not days:
        return
    arrived = tables.read_table(spark, BRONZE, warehouse).where(F.col("_ingest_date").isin(days))
    actions = filter_user_actions(filter_lateness(arrived, "_ingest_date", days=lateness_days), kinds)
    first = days[0] - _dt.timedelta(days=lateness_days)
    target = filter_date_range(tables.read_table(spark, SILVER, warehouse), first, days[-1], ts=None)
    absent, key = dealt_by_day(rows_absent_from(actions, target))
    tables.append(distinct_by_key(absent, key), SILVER, warehouse, gather=False)


def _split_null_keys(df: DataFrame, null_keys: str) -> DataFrame:
    """Apply the NULL-key policy: ``fail`` stops the job, ``skip`` leaves such rows out."""
    if null_keys not in ("fail", "skip"):
        raise ValueError(f"null_keys must be 'fail' or 'skip', not {null_keys!r}")
    if null_keys == "fail":
        bad = rows_without_session(df).select(*NATURAL_KEY).limit(1).collect()
        if bad:
            raise ValueError(
                "gold: an action has a NULL user_id, product_code or timestamp and cannot get a "
                f"session id (first one: {tuple(bad[0])}); rerun with null_keys='skip' to leave such rows out"
            )
    return df.where(
        F.col("user_id").isNotNull() & F.col("product_code").isNotNull() & F.col("timestamp").isNotNull()
    )


def _seeds(gold: DataFrame, lo: _dt.date, gap_seconds: int) -> DataFrame:
    """Per (user, product), the last gold row within ``gap_seconds`` before ``lo``.

    Its stored session start continues into the recomputed days. Only the
    ``date`` partitions that can hold such rows are read.
    """
    lo_s = int(_dt.datetime.combine(lo, _dt.time()).replace(tzinfo=_dt.timezone.utc).timestamp())
    back_days = math.ceil(gap_seconds / 86400) + 1
    near = gold.where(
        (F.col("date") >= F.lit(lo - _dt.timedelta(days=back_days))) & (F.col("date") < F.lit(lo))
    ).withColumn("_sf_s", epoch_seconds("timestamp"))
    near = near.where(F.col("_sf_s") >= F.lit(lo_s - gap_seconds))
    last = near.groupBy(*SESSION_KEYS).agg(
        F.max(F.struct(F.col("_sf_s"), session_start_of_id("session_id").alias("start"), F.col("timestamp"))).alias("_sf_last")
    )
    return last.select(
        *SESSION_KEYS,
        F.col("_sf_last.timestamp").alias("timestamp"),
        F.col("_sf_last.start").alias("_sf_hint"),
    )


def first_uncrossed_day(silver: DataFrame, from_day: _dt.date, gap_seconds: int) -> _dt.date:
    """The first day ``D >= from_day`` whose following midnight no session crosses.

    A session crosses the midnight after ``D`` when a (user, product) has its
    last action before it and its first action after it at most ``gap_seconds``
    apart. Only actions within one gap of a midnight are read; the crossed
    days form a calendar-sized list.
    """
    s = epoch_seconds("timestamp")
    sod = F.pmod(s, F.lit(86400))
    near = silver.where(F.col("date") >= F.lit(from_day)).select(*SESSION_KEYS, "date", s.alias("_sf_s"), sod.alias("_sf_sod"))
    near = near.where(
        F.col("user_id").isNotNull() & F.col("product_code").isNotNull() & F.col("_sf_s").isNotNull()
    )
    before = (
        near.where(F.col("_sf_sod") >= F.lit(86400 - gap_seconds))
        .groupBy(*SESSION_KEYS, F.col("date").alias("_sf_day"))
        .agg(F.max("_sf_s").alias("_sf_last"))
    )
    after = (
        near.where(F.col("_sf_sod") < F.lit(gap_seconds))
        .groupBy(*SESSION_KEYS, F.date_sub("date", 1).alias("_sf_day"))
        .agg(F.min("_sf_s").alias("_sf_first"))
    )
    crossed = (
        before.join(after, [*SESSION_KEYS, "_sf_day"])
        .where(F.col("_sf_first") - F.col("_sf_last") <= F.lit(gap_seconds))
        .select("_sf_day")
        .distinct()
    )
    days = {r[0] for r in crossed.collect()}
    day = from_day
    while day in days:
        day += _dt.timedelta(days=1)
    return day


def silver_to_gold(
    spark: SparkSession,
    warehouse: str,
    start=None,
    end=None,
    mode: str = REPLACE,
    gap_seconds: int = SESSION_GAP_SECONDS,
    null_keys: str = "fail",
    null_safe: bool = True,
    silver: DataFrame | None = None,
) -> None:
    """Label silver actions with session ids and write them to gold.

    ``replace`` (default): recompute the days from ``start`` and overwrite
    those ``date`` partitions; gold then equals a full sessionization of
    silver, provided gold was up to date before ``start`` and no silver rows
    were added after ``end``. The recomputation stops at the first midnight
    at or after ``end`` that no session crosses, since labels after it do not
    depend on earlier rows; a backfill of old days therefore rewrites only
    them and the sessions running on from them. Without ``end`` it runs to
    the newest day, without ``start`` all of gold is recomputed.

    ``insert_only``: relabel the days ``start .. end`` from silver, which holds
    every action that gold has, and append labelled rows whose key and id are
    not yet in gold.

    ``null_keys``: a NULL user, product or time gives no session id; ``fail``
    stops the job with a clear message, ``skip`` leaves such rows out of gold.

    ``silver`` optionally gives the silver table as it was read before, so that
    rows added since do not count.
    """
    lo, hi = parse_date(start), parse_date(end)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError(f"start date {lo} is after end date {hi}")
    silver = tables.read_table(spark, SILVER, warehouse) if silver is None else silver
    gold = tables.read_table(spark, GOLD, warehouse)
    cols = [f.name for f in GOLD.schema.fields]

    if mode == REPLACE:
        fresh = silver if lo is None else silver.where(F.col("date") >= F.lit(lo))
        # Partition pruning leaves no files to read when nothing lies after
        # ``end`` (the usual daily run), so this probe is cheap.
        # A gap of over a day can span several midnights, so all later days are recomputed.
        bounded = lo is not None and hi is not None and gap_seconds <= 86400
        if bounded and silver.where(F.col("date") > F.lit(hi)).limit(1).collect():
            cut = first_uncrossed_day(silver, hi, gap_seconds)
            fresh = fresh.where(F.col("date") <= F.lit(cut))
        fresh = _split_null_keys(fresh, null_keys).withColumn("_sf_hint", F.lit(None).cast("long"))
        if lo is not None:
            seeds = _seeds(gold, lo, gap_seconds)
            seed_rows = seeds.select(
                *SESSION_KEYS,
                "timestamp",
                "_sf_hint",
                F.lit(True).alias("_sf_seed"),
            )
            fresh = fresh.withColumn("_sf_seed", F.lit(False)).unionByName(seed_rows, allowMissingColumns=True)
        else:
            fresh = fresh.withColumn("_sf_seed", F.lit(False))
        labelled = sessionize(fresh, gap_seconds=gap_seconds, start_hint="_sf_hint", keep_start=True)
        # The id repeats the account, so it is made once the rows are gathered by day.
        rows = labelled.where(~F.col("_sf_seed")).select(*(c for c in cols if c != "session_id"), "session_start")
        out = rows.hint("rebalance", "date").withColumn("session_id", session_id(start="session_start"))
        # Gold is only read before ``lo`` (the seeds) and only partitions from
        # ``lo`` on are replaced, so one job can read and overwrite it.
        tables.overwrite_partitions(out, GOLD, warehouse, gather=False)
        return

    if mode != INSERT_ONLY:
        raise ValueError(f"mode must be {REPLACE!r} or {INSERT_ONLY!r}, not {mode!r}")
    window = _split_null_keys(filter_date_range(silver, lo, hi, ts=None), null_keys)
    labelled = sessionize(window, gap_seconds=gap_seconds).select(*cols)
    target = filter_date_range(gold, lo, hi, ts=None)
    new = rows_absent_from(labelled, target, list(NATURAL_KEY) + ["session_id"], null_safe)
    tables.append(new, GOLD, warehouse)


def insert_labels(
    spark: SparkSession,
    warehouse: str,
    days: Iterable[_dt.date],
    lateness_days: int = LATENESS_DAYS,
    gap_seconds: int = SESSION_GAP_SECONDS,
    null_keys: str = "fail",
) -> None:
    """Insert into gold what ``insert_only`` runs of several days would, from a silver table that has them all.

    The run of a day labels the actions of its window that had arrived by then.
    Sessions are found for each run from slots of time as long as the gap (see
    :func:`~sessionflow.operators.sessions.session_starts`), and a slot's
    different starts are then joined to its actions once, so that the actions
    are not labelled anew for every run.
    """
    days = sorted(set(days))
    if not days:
        return
    first = days[0] - _dt.timedelta(days=lateness_days)
    silver = filter_date_range(tables.read_table(spark, SILVER, warehouse), first, days[-1], ts=None)
    silver = _split_null_keys(silver.where(F.col("_ingest_date") <= F.lit(days[-1])), null_keys)
    second = epoch_seconds("timestamp")
    rows = silver.withColumn("_sf_slot", F.floor(second / F.lit(max(gap_seconds, 1))))
    # Windows begin and end at midnight, so a slot ends there too.
    place = [*SESSION_KEYS, "date", "_sf_slot"]
    arrived = rows.groupBy(*place, "_ingest_date").agg(F.min(second).alias("_sf_lo"), F.max(second).alias("_sf_hi"))
    runs = F.filter(
        F.array(*map(F.lit, days)),
        lambda day: (day >= F.col("_ingest_date")) & F.col("date").between(F.date_sub(day, lateness_days), day),
    )
    slots = arrived.withColumn("_sf_run", F.explode(runs)).groupBy("_sf_run", *place)
    slots = slots.agg(F.min("_sf_lo").alias("_sf_lo"), F.max("_sf_hi").alias("_sf_hi"))
    w = Window.partitionBy("_sf_run", *SESSION_KEYS).orderBy("_sf_slot", "date")
    before = F.lag("_sf_hi").over(w)
    begins = before.isNull() | (F.col("_sf_lo") - before > F.lit(gap_seconds))
    starts = slots.withColumn("_sf_mark", F.when(begins, F.col("_sf_lo"))).select(
        "_sf_run", *place, F.max("_sf_mark").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sf_start")
    )
    # An action has every start that its slot had in a run since its arrival.
    starts = starts.groupBy(*place, "_sf_start").agg(F.max("_sf_run").alias("_sf_last"))
    labelled = rows.join(starts, place).where("_sf_last >= _ingest_date")
    labelled = labelled.withColumn("session_id", session_id(start="_sf_start")).select(*GOLD.schema.fieldNames())
    target = filter_date_range(tables.read_table(spark, GOLD, warehouse), first, days[-1], ts=None)
    tables.append(rows_absent_from(labelled, target, [*NATURAL_KEY, "session_id"]), GOLD, warehouse)


def daily_run(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    as_of,
    start=None,
    end=None,
    mode: str = REPLACE,
    lateness_days: int = LATENESS_DAYS,
    gap_seconds: int = SESSION_GAP_SECONDS,
    null_keys: str = "fail",
    layers=("bronze", "silver", "gold"),
) -> None:
    """Bronze, silver and gold for one delivery day over one window, in that order."""
    win = RunWindow.for_delivery(as_of, lateness_days, start, end)
    if "bronze" in layers:
        ingest(spark, source_dir, warehouse, win.start, win.end, win.as_of, lateness_days)
    if "silver" in layers:
        bronze_to_silver(spark, warehouse, win.start, win.end, win.as_of, lateness_days=lateness_days)
    if "gold" in layers:
        silver_to_gold(
            spark, warehouse, win.start, win.end, mode=mode, gap_seconds=gap_seconds, null_keys=null_keys
        )


def _catch_up(spark, source_dir, warehouse, days, mode, lateness_days, gap_seconds, null_keys) -> None:
    """All layers for a few days in ascending order, each layer at once."""
    there = ingest_deliveries(spark, source_dir, warehouse, days, lateness_days)
    arrivals_to_silver(spark, warehouse, there, lateness_days=lateness_days)
    if mode == INSERT_ONLY:
        insert_labels(spark, warehouse, there, lateness_days, gap_seconds, null_keys)
    else:
        # Days between two windows are not labelled, as no run would.
        windows: list[list[_dt.date]] = []
        for day in there:
            if windows and day - _dt.timedelta(days=lateness_days + 1) <= windows[-1][1]:
                windows[-1][1] = day
            else:
                windows.append([day - _dt.timedelta(days=lateness_days), day])
        for start, end in windows:
            silver_to_gold(spark, warehouse, start, end, mode=mode, gap_seconds=gap_seconds, null_keys=null_keys)
    if len(there) < len(days):
        raise MissingDeliveryError(f"delivery {days[len(there)]} has no files in {source_dir}")


def daily_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    days: Iterable,
    mode: str = REPLACE,
    lateness_days: int = LATENESS_DAYS,
    gap_seconds: int = SESSION_GAP_SECONDS,
    null_keys: str = "fail",
    after: Callable[[_dt.date, str], None] | None = None,
) -> None:
    """Bring all layers up to date with the deliveries of ``days``, in the given order.

    The tables end as after one :func:`daily_run` after another. Days in
    ascending order are loaded together, up to a month at once, so that an event
    is moved once per layer and not once for every delivery whose window it is in.
    A missing delivery ends the loads after it.

    If ``after`` is given, every layer runs for every day, with neighbouring days
    side by side: while gold labels one day, silver takes the next one and bronze
    loads the one after it. A layer takes a day once the layer before it has
    succeeded with that day, and reads that layer as it was then.
    ``after(day, layer)`` is called after each load, before that layer's next one.
    The same is done for days out of order, and for ``insert_only`` runs of days
    that silver already holds arrivals of, since these labels depend on what silver
    held at the time.
    """
    days = [parse_date(day) for day in days]
    together = after is None and days == sorted(set(days))
    if together and days and mode == INSERT_ONLY:
        silver = tables.read_table(spark, SILVER, warehouse)
        together = not silver.where(F.col("_ingest_date") >= F.lit(days[0])).limit(1).collect()
    if together:
        for i in range(0, len(days), DAYS_AT_ONCE):
            _catch_up(spark, source_dir, warehouse, days[i : i + DAYS_AT_ONCE], mode, lateness_days, gap_seconds, null_keys)
        return

    def load(win, _):
        ingest(spark, source_dir, warehouse, win.start, win.end, win.as_of, lateness_days)

    def keep(win, _):
        bronze_to_silver(spark, warehouse, win.start, win.end, win.as_of, lateness_days=lateness_days)
        return tables.read_table(spark, SILVER, warehouse)

    def label(win, silver):
        silver_to_gold(
            spark, warehouse, win.start, win.end, mode=mode, gap_seconds=gap_seconds, null_keys=null_keys, silver=silver
        )

    def step(run, layer, win, day_before, layer_before):
        if day_before is not None:
            day_before.result()
        done = run(win, layer_before and layer_before.result())
        if after is not None:
            after(win.as_of, layer)
        return done

    steps = (("bronze", load), ("silver", keep), ("gold", label))
    last = dict.fromkeys(("bronze", "silver", "gold"))
    with ThreadPoolExecutor(1) as bronze, ThreadPoolExecutor(1) as silver, ThreadPoolExecutor(1) as gold:
        for day in days:
            win, before = RunWindow.for_delivery(day, lateness_days), None
            for (layer, run), worker in zip(steps, (bronze, silver, gold), strict=True):
                before = last[layer] = worker.submit(step, run, layer, win, last[layer], before)
    for run in last.values():
        if run is not None:
            run.result()


def layer_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and distinct natural keys of each layer table."""
    out = None
    for spec in (BRONZE, SILVER, GOLD):
        t = tables.read_table(spark, spec, warehouse)
        rows, key = gathered_by_day(t)
        per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_sf_n"))
        part = per_key.agg(
            F.lit(spec.name).alias("layer"),
            F.coalesce(F.sum("_sf_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
        out = part if out is None else out.unionByName(part)
    return out
