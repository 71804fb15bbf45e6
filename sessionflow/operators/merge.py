"""Insert-if-absent merges, expressed as anti joins.

The tables are plain partitioned Parquet, which has no ``MERGE``. Every merge
the jobs need only inserts rows whose key is missing from the target, so a
left anti join followed by an append gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.model import NATURAL_KEY


def rows_absent_from(
    new: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    null_safe: bool = True,
    except_same: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``new`` whose key matches no row of ``target``.

    With ``except_same``, target rows that also agree in all of these columns do not count.

    Only the key columns of ``target`` are read. With ``null_safe`` (the
    default) NULL equals NULL, so a row with a NULL key part is not inserted
    again on every rerun; ``null_safe=False`` compares with plain ``=``. Copies
    among ``new`` rows all survive. Spark plans the join as a shuffled hash or
    sort-merge anti join, or broadcasts the target when it is small enough.
    """
    keys = list(keys)
    left = new.alias("_sf_new")
    right = target.select(*keys, *except_same).alias("_sf_old")
    cond = None
    for k in keys:
        lc, rc = F.col(f"_sf_new.{k}"), F.col(f"_sf_old.{k}")
        c = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = c if cond is None else cond & c
    if except_same:
        cond = cond & ~reduce(and_, (F.col(f"_sf_new.{c}").eqNullSafe(F.col(f"_sf_old.{c}")) for c in except_same))
    return left.join(right, cond, "left_anti").select(*[F.col(f"_sf_new.{c}").alias(c) for c in new.columns])
