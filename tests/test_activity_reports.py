"""Activity reports against plain loops over made-up events, and estimated users of periods."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import events, ts
from sessionflow.operators.last_before import last_event_before
from sessionflow.operators.sessions import session_slots
from sessionflow.plans import activity_reports, period_users

EPOCH = dt.datetime(1970, 1, 1)


def _random_events(seed, n, kinds="abcdef"):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1, 22)
    for _ in range(n):
        at = start + dt.timedelta(seconds=rng.randint(0, 14_400), microseconds=rng.choice([0, 0, 1, 500_000]))
        yield rng.choice(["u1", "u2", None]), rng.choice(kinds), at.isoformat(" "), rng.choice(["VS", "vs", None])


def test_last_event_before_equals_a_loop(spark):
    made_up = [*_random_events(1, 400), ("u1", "a", "2024-03-01 00:00:00", "VS")]
    rows = [r for r in made_up if r[1] in "abc"]
    past = [r for r in made_up if r[1] in "def"]
    got = last_event_before(events(spark, rows), events(spark, past + past[:50]), ["event_id"], slot_seconds=600).collect()
    expected = []
    for user, kind, at, product in rows:
        before = [(ts(t), k) for u, k, t, p in past if None not in (user, product) and (u, p) == (user, product) and ts(t) < ts(at)]
        expected.append((user, kind, ts(at), product, max(before, default=None)))
    assert sorted(map(repr, ((*r[:4], tuple(r[4]) if r[4] else None) for r in got))) == sorted(map(repr, expected))


def _sessions(rows):
    """Distinct actions of each session, in order."""
    by_key = defaultdict(set)
    for user, kind, at, product in rows:
        if None not in (user, product):
            by_key[user, product].add((ts(at), kind))
    for (_, product), places in by_key.items():
        session = []
        for at, kind in sorted(places):
            if session and int((at - EPOCH).total_seconds()) - int((session[-1][0] - EPOCH).total_seconds()) > 300:
                yield product, session
                session = []
            session.append((at, kind))
        yield product, session


def test_peak_and_funnel_equal_a_loop(spark):
    # A session of one user runs over two midnights.
    endless = [("u3", "b", (dt.datetime(2024, 1, 1, 23) + dt.timedelta(seconds=300 * i)).isoformat(" "), "VS") for i in range(320)]
    rows = [*_random_events(2, 500, "abc"), *endless]
    opened, funnels = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: [0, 0, 0, 0])
    for product, session in _sessions(rows):
        first, last = (int((session[i][0] - EPOCH).total_seconds()) for i in (0, -1))
        for second in range(first, last + 1):
            opened[product, second // 86_400][second] += 1
        reached = 0
        for _, kind in session:
            reached += reached < 3 and kind == "abc"[reached]
        for n in range(reached + 1):
            funnels[product][n] += 1
    peaks = {}
    for (product, _), seconds in opened.items():
        count, second = min((-n, s) for s, n in seconds.items())
        at = EPOCH + dt.timedelta(seconds=second)
        peaks[at.date(), product] = (-count, at)
    actions = events(spark, rows)
    got = activity_reports.open_sessions_peak(session_slots(actions)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == peaks and len(got) == len(peaks)
    got = activity_reports.funnel(actions).collect()
    assert {(r["product_code"], r["step"]): (r["event_id"], r["sessions"], r["share"]) for r in got} == {
        (p, n): ("abc"[n - 1], c[n], c[n] / c[0]) for p, c in funnels.items() for n in (1, 2, 3)
    }


def test_users_of_periods_from_summaries_added_day_by_day(spark, scratch):
    path = f"{scratch}/summaries"
    # 3,000 made-up users; a third of them comes back on each later date.
    days = [spark.range(1000 * d, 1000 * d + 1500).select(
        F.col("id").cast("string").alias("user_id"), F.lit("VS").alias("product_code"), F.lit(dt.date(2024, 1, 1 + d)).alias("date")
    ) for d in (0, 1, 2)]
    for day in (days[1], days[0], days[1], days[2].unionByName(days[0].limit(10))):
        period_users.add_to_summaries(day, path)
    got = {(r["start_date"].day, r["end_date"].day): r["users_estimate"] for r in period_users.users_of_periods(period_users.read_summaries(spark, path)).collect()}
    exact = {(a, b): 1000 * (b - a) + 1500 for a in (1, 2, 3) for b in (1, 2, 3) if a <= b}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_periods_of_all_deliveries_are_close(spark, sf001):
    got = {tuple(r)[:3]: r[3] for r in period_users.active_users_any_period(spark, sf001).collect()}
    days = activity_reports.filter_user_actions(activity_reports.accepted_events(activity_reports.load(spark, sf001, "usage_events")))
    users = defaultdict(lambda: defaultdict(set))
    for user, product, date in days.select("user_id", "product_code", "date").distinct().collect():
        if None not in (user, product):
            users[product][date].add(user)
    exact = {(p, a, b): len(set().union(*(u for d, u in by.items() if a <= d <= b))) for p, by in users.items() for a in by for b in by if a <= b}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n >= 100 else 5) for k, n in exact.items())
