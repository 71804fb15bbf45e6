"""Layer jobs: late data, reruns, copies, NULL keys and two deliveries of stand-in events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import events
from sessionflow.model import BRONZE, GOLD, LAYERS, NATURAL_KEY, SILVER
from sessionflow.plans import layers
from sessionflow.sources import tables
from sessionflow.sources.deliveries import MissingDeliveryError, write_delivery


def _counts(spark, warehouse):
    return {
        spec.name: tables.read_table(spark, spec, warehouse).count() for spec in (BRONZE, SILVER, GOLD)
    }


@pytest.mark.parametrize("mode,gold_rows,sessions", [("replace", 3, 1), ("insert_only", 4, 2)])
def test_late_event_bridges_two_sessions(spark, scratch, mode, gold_rows, sessions):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    # Made-up user u1: two sessions on the 10th, bridged by a late event delivered on the 12th.
    write_delivery(
        events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS"), ("u1", "b", "2024-01-10 12:08:00", "VS")]),
        source,
        "2024-01-10",
    )
    write_delivery(
        events(
            spark,
            [
                ("u1", "c", "2024-01-10 12:04:00", "VS"),
                ("u1", "a", "2024-01-10 12:00:00", "VS"),
                ("u1", "a", "2024-01-06 12:00:00", "VS"),
            ],
        ),
        source,
        "2024-01-12",
    )
    for day in ("2024-01-10", "2024-01-12"):
        layers.daily_run(spark, source, warehouse, day, mode=mode)
    counts = _counts(spark, warehouse)
    assert counts["bronze"] == 3 and counts["silver"] == 3
    gold = tables.read_table(spark, GOLD, warehouse)
    assert gold.count() == gold_rows
    assert gold.select("session_id").distinct().count() == sessions
    if mode == "replace":
        assert {r.session_id for r in gold.collect()} == {"u1#VS#1704888000"}
        assert gold.select("_ingest_date").distinct().count() == 2
    redelivered = tables.read_table(spark, SILVER, warehouse).where(F.col("event_id") == "a").first()
    assert redelivered._ingest_date == dt.date(2024, 1, 10)
    # A rerun of either day changes nothing.
    layers.daily_run(spark, source, warehouse, "2024-01-12", mode=mode)
    assert _counts(spark, warehouse) == counts


def test_copies_inside_one_file_and_across_files(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    row = ("u1", "a", "2024-01-10 12:00:00", "VS")
    write_delivery(events(spark, [row, row]), source, "2024-01-10")
    write_delivery(events(spark, [row]), source, "2024-01-11")
    layers.ingest(spark, source, warehouse)
    layers.bronze_to_silver(spark, warehouse)
    layers.silver_to_gold(spark, warehouse)
    assert _counts(spark, warehouse) == {"bronze": 3, "silver": 1, "gold": 1}


def test_null_key_is_loaded_once_and_gold_fails_clearly(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    write_delivery(events(spark, [("u1", "a", "2024-01-10 12:00:00", None)]), source, "2024-01-10")
    for _ in range(2):
        layers.ingest(spark, source, warehouse, as_of="2024-01-10")
        layers.bronze_to_silver(spark, warehouse, as_of="2024-01-10")
    assert tables.read_table(spark, BRONZE, warehouse).count() == 1
    assert tables.read_table(spark, SILVER, warehouse).count() == 1
    with pytest.raises(Exception, match="NULL"):
        layers.silver_to_gold(spark, warehouse, "2024-01-05", "2024-01-10")
    layers.silver_to_gold(spark, warehouse, "2024-01-05", "2024-01-10", null_keys="skip")
    assert tables.read_table(spark, GOLD, warehouse).count() == 0


def test_missing_delivery_is_an_error(spark, scratch):
    with pytest.raises(MissingDeliveryError):
        layers.ingest(spark, f"{scratch}/nothing", f"{scratch}/wh", as_of="2024-01-10")


def test_reversed_range_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        layers.bronze_to_silver(spark, f"{scratch}/wh", start="2024-01-10", end="2024-01-01")


def test_empty_window_writes_nothing_and_removes_nothing(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    write_delivery(events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS")]), source, "2024-01-10")
    layers.daily_run(spark, source, warehouse, "2024-01-10")
    before = _counts(spark, warehouse)
    layers.silver_to_gold(spark, warehouse, "2024-02-01", "2024-02-05")
    assert _counts(spark, warehouse) == before


@pytest.mark.parametrize("mode,extra", [("replace", 0), ("insert_only", 1)])
def test_session_crossing_the_window_edge(spark, scratch, mode, extra):
    """A session from 23:58 to 00:02 keeps its id when a run starts at midnight in replace mode."""
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    # Made-up user u3 with two actions around midnight.
    write_delivery(
        events(spark, [("u3", "a", "2024-01-10 23:58:00", "PC"), ("u3", "b", "2024-01-11 00:02:00", "PC")]),
        source,
        "2024-01-11",
    )
    layers.daily_run(spark, source, warehouse, "2024-01-11", mode=mode)
    before = {r.session_id for r in tables.read_table(spark, GOLD, warehouse).collect()}
    assert before == {"u3#PC#1704931080"}
    layers.silver_to_gold(spark, warehouse, "2024-01-11", "2024-01-16", mode=mode)
    gold = tables.read_table(spark, GOLD, warehouse)
    assert gold.count() == 2 + extra
    if mode == "insert_only":
        assert "u3#PC#1704931320" in {r.session_id for r in gold.collect()}
    else:
        assert {r.session_id for r in gold.collect()} == before


def test_backfill_of_old_days_equals_full_recompute(spark, scratch):
    """New silver rows on old days, relabelled with a bounded window, give the full labelling."""
    from sessionflow.operators.sessions import sessionize
    from sessionflow.sources.synthetic import delivery_events

    warehouse = f"{scratch}/wh"
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(8)]
    # Generated actions, plus made-up ones that keep sessions running across midnights.
    base = None
    for d in days:
        part = delivery_events(spark, d, seed=5, users=3, min_rows=20, max_rows=40)
        base = part if base is None else base.unionByName(part)
    bridge = events(
        spark,
        [("u9", "a", f"2024-03-0{i} 23:58:00", "VS") for i in range(2, 7)]
        + [("u9", "b", f"2024-03-0{i} 00:01:00", "VS") for i in range(3, 8)],
    )
    rows = base.unionByName(bridge).where(F.col("event_id").isin("a", "b", "c")).distinct()
    lineage = {
        "_source_file": F.lit("file:/made/up/batch.parquet"),
        "_ingest_ts": F.lit(dt.datetime(2024, 3, 9)),
        "_ingest_date": F.lit(dt.date(2024, 3, 9)),
    }
    rows = rows.withColumn("date", F.to_date("timestamp")).withColumns(lineage)
    rows = rows.where(F.col("date").between(dt.date(2024, 3, 1), dt.date(2024, 3, 8)))
    late = rows.where(F.hash("user_id", "timestamp", "event_id") % 4 == 0)
    tables.append(rows.subtract(late), SILVER, warehouse)
    layers.silver_to_gold(spark, warehouse)
    tables.append(late.where(F.col("date").between(dt.date(2024, 3, 3), dt.date(2024, 3, 4))), SILVER, warehouse)
    layers.silver_to_gold(spark, warehouse, "2024-03-03", "2024-03-04")
    tables.append(late.where(F.col("date") != dt.date(2024, 3, 3)).where(F.col("date") != dt.date(2024, 3, 4)), SILVER, warehouse)
    layers.silver_to_gold(spark, warehouse, "2024-03-01", "2024-03-08")
    silver = tables.read_table(spark, SILVER, warehouse)
    key = ("user_id", "event_id", "timestamp", "product_code")
    expected = {tuple(r[k] for k in key): r.session_id for r in sessionize(silver).collect()}
    got = {tuple(r[k] for k in key): r.session_id for r in tables.read_table(spark, GOLD, warehouse).collect()}
    assert got == expected and len(got) > 100
    assert layers.first_uncrossed_day(silver, dt.date(2024, 3, 3), 300) == dt.date(2024, 3, 7)


def test_redelivery_after_a_folder_load_adds_nothing(spark, scratch):
    rows = [("u1", "a", "2024-01-10 12:00:00", "VS"), ("u1", "b", "2024-01-12 12:00:00", "VS")]
    write_delivery(events(spark, rows), f"{scratch}/src", "2024-01-10")
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/wh")  # no horizon: a row dated after its delivery is kept
    write_delivery(events(spark, rows), f"{scratch}/src", "2024-01-12")
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/wh", as_of="2024-01-12")
    assert tables.read_table(spark, BRONZE, f"{scratch}/wh").count() == 2
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/wh", start="2024-01-09", end="2024-01-13", as_of="2024-01-10")
    assert tables.read_table(spark, BRONZE, f"{scratch}/wh").count() == 2


def test_rerun_repairs_a_half_written_day(spark, scratch):
    copies = [("u1", "a", "2024-01-10 12:00:00", "VS")] * 2 + [("u1", "b", "2024-01-10 12:01:00", "VS")]
    write_delivery(events(spark, copies), f"{scratch}/src", "2024-01-10")
    for name in ("whole", "cut"):
        layers.ingest(spark, f"{scratch}/src", f"{scratch}/{name}", as_of="2024-01-10")
    # Leave one of the two copies behind, as a write that was stopped half-way might.
    part = tables.read_table(spark, BRONZE, f"{scratch}/whole").limit(1)
    tables.overwrite_partitions(part, BRONZE, f"{scratch}/cut")
    assert tables.read_table(spark, BRONZE, f"{scratch}/cut").count() == 1
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/cut", as_of="2024-01-10")
    results = [sorted(tables.read_table(spark, BRONZE, f"{scratch}/{n}").select(*NATURAL_KEY).collect()) for n in ("whole", "cut")]
    assert results[0] == results[1] and len(results[0]) == 3


def test_a_daily_load_removes_nothing_from_its_arrival_day(spark, scratch):
    """Rows of a folder load, or of a load with wider dates, outlive the daily load of the same day."""
    rows = [("u1", k, f"2024-01-{d} 12:00:00", "VS") for k, d in (("a", "01"), ("b", "09"), ("c", "10"))]
    write_delivery(events(spark, rows), f"{scratch}/src", "2024-01-10")
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/folder", now=dt.datetime(2024, 1, 10, 8))
    layers.ingest(spark, f"{scratch}/src", f"{scratch}/wide", start="2024-01-01", as_of="2024-01-10")
    for name in ("folder", "wide"):
        before = sorted(tables.read_table(spark, BRONZE, f"{scratch}/{name}").collect())
        layers.ingest(spark, f"{scratch}/src", f"{scratch}/{name}", as_of="2024-01-10")
        assert sorted(tables.read_table(spark, BRONZE, f"{scratch}/{name}").collect()) == before
        assert len(before) == 3


def test_missing_value_in_a_required_column_stops_the_write(spark, scratch):
    row = spark.createDataFrame([(None,)], "_source_file string")
    for f in BRONZE.schema.fields:
        if f.name != "_source_file":
            row = row.withColumn(f.name, F.lit(None).cast(f.dataType))
    with pytest.raises(Exception, match="NULL in NOT NULL column"):
        tables.conform(row, BRONZE).collect()


@pytest.mark.parametrize("mode", ["replace", "insert_only"])
def test_days_side_by_side_equal_days_one_after_another(spark, scratch, mode):
    source = f"{scratch}/src"
    days = ["2024-01-10", "2024-01-11", "2024-01-12"]
    # Made-up events: each later delivery brings one that joins or extends a session of the first.
    for day, times in zip(days, (("10 23:50", "10 23:59"), ("10 23:54", "11 00:03"), ("10 23:46", "12 09:00")), strict=True):
        write_delivery(events(spark, [("u1", "a", f"2024-01-{t}:00", "VS") for t in times]), source, day)
    counts, results = [], []

    def count(day, layer):
        counts.append((layer, day.day, tables.read_table(spark, LAYERS[layer], f"{scratch}/together").count()))

    layers.daily_runs(spark, source, f"{scratch}/together", days, mode=mode, after=count)
    for day in days:
        layers.daily_run(spark, source, f"{scratch}/alone", day, mode=mode)
    for name in ("together", "alone"):
        gold = tables.read_table(spark, GOLD, f"{scratch}/{name}")
        results.append(sorted(gold.select("timestamp", "session_id", "_ingest_date").collect()))
    assert results[0] == results[1]
    assert [n for layer, _, n in sorted(counts) if layer != "gold"] == [2, 4, 6, 2, 4, 6]
    assert [n for layer, _, n in sorted(counts) if layer == "gold"] == ([2, 4, 6] if mode == "replace" else [2, 5, 11])


def test_a_failed_day_ends_the_days_after_it(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    for day in ("2024-01-10", "2024-01-12"):
        write_delivery(events(spark, [("u1", "a", f"{day} 12:00:00", "VS")]), source, day)
    with pytest.raises(MissingDeliveryError):
        layers.daily_runs(spark, source, warehouse, ["2024-01-10", "2024-01-11", "2024-01-12"])
    assert [tables.read_table(spark, spec, warehouse).count() for spec in LAYERS.values()] == [1, 1, 1]


def test_inserted_labels_depend_on_silver_only(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    write_delivery(events(spark, [("u1", "a", f"2024-01-10 12:0{m}:00", "VS") for m in (0, 4, 8)]), source, "2024-01-10")
    layers.daily_run(spark, source, warehouse, "2024-01-10", mode="insert_only")
    # Silver loses the action in the middle, which gold still has.
    tables.delete_rows(spark, SILVER, warehouse, F.col("timestamp") == F.lit(dt.datetime(2024, 1, 10, 12, 4)))
    layers.silver_to_gold(spark, warehouse, "2024-01-05", "2024-01-10", mode="insert_only")
    ids = [r[0].rsplit("#")[-1] for r in tables.read_table(spark, GOLD, warehouse).select("session_id").collect()]
    assert sorted(ids) == ["1704888000"] * 3 + ["1704888480"]


def test_arrivals_taken_together_keep_their_first_lineage(spark, scratch):
    source, warehouse = f"{scratch}/src", f"{scratch}/wh"
    write_delivery(events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS")] * 2), source, "2024-01-10")
    write_delivery(events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS"), (None, "b", "2024-01-09 12:00:00", "VS")]), source, "2024-01-11")
    days = [dt.date(2024, 1, 10), dt.date(2024, 1, 11)]
    for day in days:
        layers.ingest(spark, source, warehouse, as_of=day)
    for _ in range(2):
        layers.arrivals_to_silver(spark, warehouse, days)
        rows = tables.read_table(spark, SILVER, warehouse).select("event_id", "_ingest_date").collect()
        assert sorted(map(tuple, rows)) == [("a", days[0]), ("b", days[1])]


@pytest.mark.parametrize("mode", ["replace", "insert_only"])
def test_a_backlog_ends_as_daily_runs_do_and_moves_gold_once(spark, scratch, monkeypatch, mode):
    source = f"{scratch}/src"
    days = [f"2024-01-{d}" for d in (10, 11, 12, 14)]
    # Made-up events: copies inside a delivery and across two, late ones that join sessions, and one too late.
    brought = (
        ["10 23:50", "10 23:59", "10 23:59", "05 10:00"],
        ["10 23:54", "11 00:03", "10 23:59", "11 08:00"],
        ["10 23:46", "12 09:00", "12 09:00", "11 07:56", "06 10:00"],
        ["14 00:00", "11 00:07", "12 09:00", "09 09:00", "08 09:00"],
    )
    for day, times in zip(days, brought, strict=True):
        write_delivery(events(spark, [("u1", k, f"2024-01-{t}:00", "VS") for t in times for k in "ad"]), source, day)
    for day in days:
        layers.daily_run(spark, source, f"{scratch}/alone", day, mode=mode)
    writes = []
    for name in ("append", "overwrite_partitions"):
        def write(df, spec, *args, _write=getattr(tables, name), **more):
            writes.append(spec.name)
            _write(df, spec, *args, **more)

        monkeypatch.setattr(tables, name, write)
    layers.daily_runs(spark, source, f"{scratch}/together", days, mode=mode)
    assert writes == ["bronze", "silver", "gold"]

    def rows(name):
        # The delivered file's path is the same for both.
        return [sorted(tables.read_table(spark, spec, f"{scratch}/{name}").collect()) for spec in LAYERS.values()]

    assert rows("together") == rows("alone")
    layers.daily_runs(spark, source, f"{scratch}/together", days, mode=mode)
    layers.daily_run(spark, source, f"{scratch}/alone", days[-1], mode=mode)
    assert rows("together")[:2] == rows("alone")[:2]
    if mode == "replace":
        assert rows("together") == rows("alone")


def test_a_backlog_completes_a_half_written_later_delivery(spark, scratch):
    source = f"{scratch}/src"
    for day, copies in (("2024-01-10", 1), ("2024-01-11", 3)):
        write_delivery(events(spark, [("u1", "a", "2024-01-10 12:00:00", "VS")] * copies), source, day)
    for name in ("alone", "together"):
        layers.ingest(spark, source, f"{scratch}/{name}", as_of="2024-01-11")
        # One of three copies is left, as after a write that was stopped half-way.
        one = spark.createDataFrame(tables.read_table(spark, BRONZE, f"{scratch}/{name}").limit(1).collect(), BRONZE.schema)
        tables.overwrite_partitions(one, BRONZE, f"{scratch}/{name}")
    days = [dt.date(2024, 1, 10), dt.date(2024, 1, 11)]
    for day in days:
        layers.ingest(spark, source, f"{scratch}/alone", as_of=day)
    layers.ingest_deliveries(spark, source, f"{scratch}/together", days)
    results = [sorted(tables.read_table(spark, BRONZE, f"{scratch}/{n}").collect()) for n in ("alone", "together")]
    assert results[0] == results[1] and len(results[0]) == 3
