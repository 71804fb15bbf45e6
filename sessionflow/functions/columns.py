"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.model import KNOWN_KINDS, NATURAL_KEY, PRODUCT_CODES


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts="timestamp") -> Column:
    """Calendar day of a timestamp; NULL stays NULL."""
    return F.to_date(col_of(ts))


def epoch_seconds(ts="timestamp") -> Column:
    """Whole epoch seconds of a wall-clock (``timestamp_ntz``) value.

    ``unix_timestamp`` on a zone-less timestamp ignores the session time zone
    and drops the fraction toward zero, so 12:10:00.9 counts as 12:10:00.
    """
    return F.unix_timestamp(col_of(ts))


def epoch_micros(ts="timestamp") -> Column:
    """Exact epoch microseconds of a wall-clock (``timestamp_ntz``) value."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), col_of(ts)
    )


def session_id(user="user_id", product="product_code", start="session_start") -> Column:
    """``user#product#start``; NULL when any part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(
        col_of(user), F.lit("#"), col_of(product), F.lit("#"), col_of(start).cast("string")
    )


def session_start_of_id(sid="session_id") -> Column:
    """The whole-second session start stored after the last ``#`` of a session id."""
    return F.substring_index(col_of(sid), "#", -1).cast("long")


def pseudonymize(number) -> Column:
    """Lower-case hex SHA-256 of the decimal text of a number."""
    return F.sha2(col_of(number).cast("string"), 256)


def key_struct(keys: Iterable[str] = NATURAL_KEY) -> Column:
    """The natural key as one struct; a struct is never NULL, even with NULL parts."""
    return F.struct(*[F.col(k) for k in keys])


# A pseudonymous user: the SHA-256 of a number in lower-case hexadecimal.
USER_ID_PATTERN = r"\A[0-9a-f]{64}\z"


def rule_no_time(ts="timestamp") -> Column:
    return col_of(ts).isNull()


def rule_bad_user(user="user_id") -> Column:
    u = col_of(user)
    return u.isNull() | ~u.rlike(USER_ID_PATTERN)


def rule_bad_kind(kind="event_id") -> Column:
    k = col_of(kind)
    return k.isNull() | ~k.isin(*KNOWN_KINDS)


def rule_bad_product(product="product_code") -> Column:
    p = col_of(product)
    return p.isNull() | ~p.isin(*PRODUCT_CODES)


VALUE_RULES = (
    ("no_time", rule_no_time),
    ("bad_user", rule_bad_user),
    ("bad_kind", rule_bad_kind),
    ("bad_product", rule_bad_product),
)
