"""Frequent values in one pass with bounded memory (Misra-Gries summaries).

Each task keeps at most ``capacity`` counters for its partition. Arrow batches
are counted with pandas and merged into the counters; whenever more than
``capacity`` values are tracked, the (capacity+1)-th largest count is
subtracted from every counter and non-positive counters are dropped. This is
the mergeable form of the Misra-Gries summary: a value's counter undercounts
its true frequency by at most ``n / (capacity + 1)`` for ``n`` rows seen.

Task summaries are added up by a small group-by (at most ``capacity`` rows per
task); the sum keeps the bound with ``n`` the total row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.sources.workspace import materialize

_TOTAL = "_sf_total"


def _summary_schema(value_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("value", value_type),
            T.StructField("count", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )


def _summarise(col: str, capacity: int):
    """The per-task function. Everything it uses is defined inside it, so Spark
    ships it by value and executors need not import this package."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        def prune(counts):
            if len(counts) <= capacity:
                return counts
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts - cut
            return counts[counts > 0]

        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[col]
            seen += len(values)
            vc = values.dropna().value_counts()
            counters = prune(counters.add(vc, fill_value=0).astype("int64"))
        out = pd.DataFrame(
            {"value": counters.index.to_list(), "count": counters.to_numpy(dtype="int64"), "is_total": False}
        )
        total = pd.DataFrame({"value": [None], "count": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def frequent_values(df: DataFrame, col: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with estimated counts.

    NULL values are never reported but count toward the total. Estimates are
    never above the true count and at most ``total / (capacity + 1)`` below it.
    A value is reported when its estimate reaches ``min_share * total -
    total / (capacity + 1)``, so every value at ``min_share`` or above appears;
    with the default capacity no value below ``min_share - 0.1%`` appears.
    """
    value_type = df.schema[col].dataType
    summaries = df.select(col).mapInPandas(_summarise(col, capacity), _summary_schema(value_type))
    merged = summaries.groupBy("is_total", "value").agg(F.sum("count").alias("count"))
    merged = materialize(merged, "heavy-hitters")
    total = merged.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    floor = min_share * total - total / (capacity + 1)
    out = merged.where(~F.col("is_total") & (F.col("count") >= F.lit(max(floor, 1.0))))
    return out.select(F.col("value").alias(col), F.col("count").cast("long").alias("rows_estimate"))
