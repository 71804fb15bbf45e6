"""Insert-if-absent into any Parquet table folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionflow.model import NATURAL_KEY
from sessionflow.operators.merge import rows_absent_from


def insert_if_absent(
    spark: SparkSession,
    new: DataFrame,
    target_path: str,
    keys: Sequence[str] = NATURAL_KEY,
    null_safe: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``new`` whose key is not in the table at ``target_path``.

    Never updates or deletes. Copies among the new rows all stay; appending the
    same rows again adds nothing. Only the target's key columns are read.
    """
    target = spark.read.schema(new.schema).parquet(target_path)
    writer = rows_absent_from(new, target, keys, null_safe).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target_path)
