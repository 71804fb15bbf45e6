"""Drop lines that many documents repeat, keeping each in the newest of them.

A line's key is the line without white space at its ends and with ASCII letters
in lower case, as a 128-bit hash. Which document keeps a line is decided batch
by batch, newest documents first, against levelled sorted runs of line hashes:
a batch is merge-anti-joined with every run, what remains was not seen in a newer
document, and becomes a run of its own. Two runs of one level are merged into
one of the next, so there are few of them however many batches came.

The runs are bucketed by hash. A new batch is shuffled once, to the buckets, and
the runs are never shuffled again, so keeping an index of all lines up to date
costs what the new documents cost, not what all earlier ones did.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sources.tables import load
from sessionflow.sources.workspace import materialize, new_work_dir

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Parts of the documents, by id, that pass the runs one after the other.
BATCHES = 4
_WHITE = b" \t\n\v\f\r"


def text_lines(text: str | None) -> list[bytes]:
    """The lines of a text in UTF-8; NULL has one empty line."""
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Hash of a line without outer white space and case; None if it has fewer than ``min_chars`` characters."""
    key = line.strip(_WHITE).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "surrogatepass")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Levelled sorted runs of line hashes: which lines came before, and the newest document of each.

    A run is a table in the shared scratch folder, bucketed and sorted by hash.
    Runs are disjoint. :meth:`close` takes them out of the catalog again.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = []
        self._tables: list[str] = []

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose ``key`` is in no run."""
        for name in (n for level in self._levels for n in level):
            lines = lines.join(self._spark.table(name).select("key").hint("merge"), "key", "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add ``lines(key, keeper)``, all of them unseen, as a run; merge runs of equal level."""
        run, level = self._write(lines), 0
        while True:
            if level == len(self._levels):
                self._levels.append([])
            if not self._levels[level]:
                self._levels[level].append(run)
                return
            other = self._levels[level].pop()
            run, level = self._write(self._spark.table(run).unionByName(self._spark.table(other))), level + 1

    def all(self) -> DataFrame | None:
        """Every line with its keeper, ``(key, keeper)``."""
        out = None
        for name in (n for level in self._levels for n in level):
            out = self._spark.table(name) if out is None else out.unionByName(self._spark.table(name))
        return out

    def close(self) -> None:
        for name in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        # Dealt out to the buckets first, so that each of them is one file.
        dealt = lines.select("key", "keeper").repartition(self._buckets, "key")
        writer = dealt.write.bucketBy(self._buckets, "key").sortBy("key")
        writer.option("path", new_work_dir(self._spark, "line-run")).saveAsTable(name)
        self._tables.append(name)
        return name


def newest_holders(lines: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``(key, keeper)``: for each ``key`` of ``lines(id, key)`` the largest ``id`` that holds it.

    The lines pass the runs in ``batches`` parts of about equal size, largest ids first.
    """
    spark = lines.sparkSession
    parts = [n / batches for n in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("id", parts)).first()[0] if parts else None
    cuts = sorted(set(cuts or []), reverse=True)
    runs = LineRuns(spark)
    try:
        for low, high in zip([*cuts, None], [None, *cuts], strict=True):
            part = lines if low is None else lines.where(F.col("id") > F.lit(low))
            part = part if high is None else part.where(F.col("id") <= F.lit(high))
            runs.add(runs.unseen(part.groupBy("key").agg(F.max("id").alias("keeper"))))
        return materialize(runs.all(), "line-keepers")
    finally:
        runs.close()


def repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """``(id, keys)``: the line keys that each document loses, for documents that lose any.

    See :func:`without_repeated_lines`.
    """

    @F.pandas_udf("array<binary>")
    def keys_of(texts: pd.Series) -> pd.Series:
        return pd.Series([list({line_key(x, min_chars) for x in text_lines(t)} - {None}) for t in texts])

    known = documents.where(F.col(id_col).isNotNull())
    lines = materialize(known.select(F.col(id_col).alias("id"), keys_of(text_col).alias("keys")).where("size(keys) > 0"), "line-keys")
    lines = lines.select("id", F.explode("keys").alias("key"))
    common = lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)
    # Most lines are in one document only: all later steps work on the few others.
    lines = materialize(lines.join(common.select("key"), "key", "left_semi"), "common-lines")
    lost = lines.join(newest_holders(lines, batches), "key").where("id != keeper")
    return lost.groupBy("id").agg(F.collect_set("key").alias("keys"))


def without_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and, in ``text_col``, the lines that stay.

    A line that at least ``min_documents`` rows hold, compared without outer white
    space and ASCII case, stays only in the row with the largest id; there, and
    where it has fewer than ``min_chars`` characters, all its repeats stay. Rows
    that share an id lose and keep the same lines. Rows without an id do not
    count and keep all lines. NULL and empty texts have one empty line. Other
    columns stay; no rows give no rows. ``id_col`` must be a number.
    """
    lost = repeated_lines(documents, id_col, text_col, min_documents, min_chars, batches)

    @F.pandas_udf("struct<text string, n_lines long, n_dropped long>")
    def kept(texts: pd.Series, lost_keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_kept(texts, lost_keys, min_chars), columns=["text", "n_lines", "n_dropped"])

    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(id_col).alias("row_id"))
    rows = rows.join(lost, F.col("row_id") == F.col("id"), "left").select("row", kept(f"row.{text_col}", "keys").alias("kept"))
    columns = [F.col("kept.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(*columns, "kept.n_lines", "kept.n_dropped")


def _kept(texts: Iterable[str | None], lost_keys: Iterable, min_chars: int) -> list[tuple[str, int, int]]:
    out = []
    for text, keys in zip(texts, lost_keys, strict=True):
        lines = text_lines(text)
        gone = set() if keys is None else set(keys)
        stay = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
        out.append((b"\n".join(stay).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(stay)))
    return out


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its lines, how many of them are dropped, and a digest of the text that remains."""
    kept = without_repeated_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
