"""Tables bucketed by a key, which take new rows without a shuffle of those they hold.

Rows with equal keys lie in the bucket of the same number, in every partition.
An anti join against the table therefore moves only the new rows: its cost
grows with a delivery and not with the history behind it. Choose the number of
buckets for the size that the table will have, since it is fixed once rows are
written: one bucket of the partitions that a load reads is one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.model import NATURAL_KEY
from sessionflow.operators.merge import rows_absent_from


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table of the session's catalog that holds each key once."""

    name: str
    path: str
    columns: str
    partition_by: str
    buckets: int
    keys: tuple[str, ...] = tuple(NATURAL_KEY)

    def declare(self, spark: SparkSession) -> None:
        """Make the table known to the catalog, with the rows that its folder already holds."""
        # No rows, so no file: this only creates a missing folder.
        spark.createDataFrame([], self.columns).write.mode("append").partitionBy(self.partition_by).parquet(self.path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) USING parquet PARTITIONED BY ({self.partition_by}) "
            f"CLUSTERED BY ({', '.join(f'`{k}`' for k in self.keys)}) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        spark.catalog.recoverPartitions(self.name)

    def absent(self, new: DataFrame, held: DataFrame) -> DataFrame:
        """Rows of ``new`` whose key is not in ``held``, a part of this table; NULL equals NULL.

        Only plain equality can use the buckets. The few rows with a NULL in
        their key are compared on their own, with the rows of that kind.
        """
        gap = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in self.keys))
        whole = rows_absent_from(new.where(~gap), held, self.keys, null_safe=False)
        return whole.unionByName(rows_absent_from(new.where(gap), held.where(gap), self.keys))

    def add(self, new: DataFrame, partitions=None) -> None:
        """Append the rows of ``new`` whose key is missing; ``new`` holds each key once.

        ``partitions`` is a condition that all partitions of the new rows meet;
        no others are read. Adding the same rows again changes nothing, so a
        load that was cut off can simply run again.
        """
        table = new.sparkSession.table(self.name)
        rows = self.absent(new, table if partitions is None else table.where(partitions))
        # One task for each bucket, so that a load adds one file to a bucket of a partition.
        rows.select(*table.columns).repartition(self.buckets, *self.keys).write.mode("append").insertInto(self.name)
