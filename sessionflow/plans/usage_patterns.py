"""How people use the products over time: retention, rolling users, paths, and where delivered rows end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.model import LATENESS_DAYS, NATURAL_KEY, SESSION_GAP_SECONDS, SESSION_KEYS, USER_ACTION_KINDS
from sessionflow.functions.columns import epoch_seconds
from sessionflow.operators.dedupe import gathered_by_day
from sessionflow.operators.filters import filter_user_actions
from sessionflow.operators.sessions import session_slots
from sessionflow.sources.tables import USAGE_EVENTS, load


def active_days(usage: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Distinct ``(user_id, product_code, date)`` with a user action that was delivered in time."""
    date = F.to_date("timestamp")
    accepted = filter_user_actions(usage).where(date.between(F.date_sub("batch_date", lateness_days), F.col("batch_date")))
    days = accepted.select("user_id", "product_code", date.alias("date")).where("user_id is not null and product_code is not null")
    return days.distinct()


def retention(days: DataFrame) -> DataFrame:
    """Per product and first day of use, the share of users active again a number of days later.

    A user has at most one row per day, so no window here grows with the events.
    """
    first = F.min("date").over(Window.partitionBy("user_id", "product_code"))
    active = days.withColumn("first_date", first).groupBy(
        "product_code", "first_date", F.date_diff("date", "first_date").alias("days_after")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("product_code", "first_date"))
    return active.withColumn("cohort_users", cohort).select(
        "product_code", "first_date", "days_after", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back in the days after their first use, per product."""
    return retention(active_days(load(spark, data_dir, USAGE_EVENTS)))


def rolling_users(days: DataFrame) -> DataFrame:
    """Distinct users of the last day, 7 days and 28 days, per date and product.

    Each active day counts for the 28 dates from it on; per user the most
    recent one decides, so a user counts once in every span.
    """
    newest = days.agg(F.max("date").alias("newest"))
    seen = days.select("product_code", "user_id", "date", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("age"))
    latest = seen.groupBy("product_code", "user_id", F.date_add("date", F.col("age")).alias("date")).agg(F.min("age").alias("age"))
    counts = latest.groupBy("date", "product_code").agg(
        *(F.count(F.when(F.col("age") < n, 1)).alias(f"users_{n}d") for n in (1, 7, 28))
    )
    # One row: the newest date of any product.
    return counts.join(F.broadcast(newest), F.col("date") <= F.col("newest")).drop("newest")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's active users over the last day, 7 days and 28 days, for every date."""
    return rolling_users(active_days(load(spark, data_dir, USAGE_EVENTS)))


def transitions(actions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often one action follows another inside sessions, with ``start`` and ``end`` around them.

    Neighbours within a slot of time are found per slot, those across slots
    from each slot's first and last action, so a long session is never sorted
    in one task.
    """
    slot = F.floor(epoch_seconds("timestamp") / gap_seconds).alias("slot")
    keys = actions.where("user_id is not null and product_code is not null and timestamp is not null")
    keys = keys.select(*NATURAL_KEY, slot).distinct()
    inside = Window.partitionBy(*SESSION_KEYS, "slot").orderBy("timestamp", "event_id")
    within = keys.select("product_code", F.col("event_id").alias("from_action"), F.lead("event_id").over(inside).alias("to_action"))
    slots = session_slots(actions, gap_seconds)
    w = Window.partitionBy(*SESSION_KEYS).orderBy("first_second")
    follows = F.lead("start").over(w) == F.col("start")
    after = F.when(follows, F.lead("first.event_id").over(w)).otherwise("end")
    across = slots.select("product_code", F.col("last.event_id").alias("from_action"), after.alias("to_action"))
    starts = slots.where("first_second = start").select("product_code", F.lit("start").alias("from_action"), F.col("first.event_id").alias("to_action"))
    every = within.where("to_action is not null").unionByName(across).unionByName(starts)
    counts = every.groupBy("product_code", "from_action", "to_action").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("product_code", "from_action"))
    return counts.withColumn("share", F.col("transitions") / total)


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which action follows which inside sessions, per product."""
    return transitions(filter_user_actions(load(spark, data_dir, USAGE_EVENTS)))


def row_fates(usage: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows per delivery day by what becomes of them on the way to a labelled event.

    Rows are counted by key and delivery day first; a key then has at most one
    row per delivery day. The rows are shuffled once.
    """
    date = F.to_date("timestamp")
    rows, key = gathered_by_day(usage)
    counted = rows.groupBy(*key, "batch_date").agg(F.count(F.lit(1)).alias("n"))
    late = date < F.date_sub("batch_date", lateness_days)
    accepted = date.isNotNull() & (date <= F.col("batch_date")) & ~late
    first = F.min(F.when(accepted, F.col("batch_date"))).over(Window.partitionBy(*key))
    fate = (
        F.when(date.isNull(), "no_time")
        .when(date > F.col("batch_date"), "future")
        .when(late, "too_old")
        .when(F.col("first") < F.col("batch_date"), "already_loaded")
        .when(~F.coalesce(F.col("event_id").isin(*USER_ACTION_KINDS), F.lit(False)), "not_action")
    )
    last = F.when(F.col("user_id").isNull() | F.col("product_code").isNull(), "no_session").otherwise("labelled")
    parts = F.when(fate.isNotNull(), F.array(F.struct(fate.alias("fate"), F.col("n").alias("rows")))).otherwise(
        F.array(F.struct(F.lit("copy").alias("fate"), (F.col("n") - 1).alias("rows")), F.struct(last.alias("fate"), F.lit(1).cast("long").alias("rows")))
    )
    rows = counted.withColumn("first", first).select("batch_date", F.inline(parts)).where("rows > 0")
    return rows.groupBy("batch_date", "fate").agg(F.sum("rows").alias("rows"))


def delivered_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered row: dropped, merged or kept as a labelled event."""
    return row_fates(load(spark, data_dir, USAGE_EVENTS))
