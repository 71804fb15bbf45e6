"""Small builders for test inputs."""

import datetime as dt

from sessionflow.model import SOURCE_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events(spark, rows):
    """Events of the source schema from (user, kind, 'YYYY-MM-DD HH:MM:SS[.f]', product) tuples."""
    data = [(u, k, ts(t) if isinstance(t, str) else t, p) for u, k, t, p in rows]
    return spark.createDataFrame(data, SOURCE_SCHEMA)


def epoch(text: str) -> int:
    return int(ts(text).replace(tzinfo=dt.timezone.utc).timestamp())


def python_sessions(rows, gap=300):
    """Plain one-pass model: {(user, product, seconds): start} per key in time order."""
    by_key = {}
    for u, p, s in rows:
        by_key.setdefault((u, p), []).append(s)
    out = {}
    for (u, p), times in by_key.items():
        start = prev = None
        for s in sorted(times):
            if prev is None or s - prev > gap:
                start = s
            out[(u, p, s)] = start
            prev = s
    return out
