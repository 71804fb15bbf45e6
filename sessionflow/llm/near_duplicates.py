"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits, each the majority vote of that bit over
the hashes of all its shingles. Documents link if their fingerprints differ in
at most three bits, and a group is everything that links reach.

Equal fingerprints are one node from the start, so thousands of copies cost as
much as one. Links between different fingerprints come from two searches:

* Differences of one or two bits: each fingerprint is entered at every point
  of its Hamming ball of radius one. Everything that meets at a point lies
  within two bits, so one link from each to the smallest of them suffices, and
  a dense cloud of variants needs no pairs.
* Differences of three bits: in one of the two halves at most one bit differs.
  Each half looks up its exact value and, for values of even parity, the ball
  of radius one around it (a single differing bit changes the parity, so one
  side of each pair suffices). The whole distance is verified in the join, and
  pairs that the first search already connected are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.components import connected_components
from sessionflow.sources.tables import load
from sessionflow.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_LOWER = bytes(range(256)).lower()
# Shingles whose bits are counted at once: bounds the memory for a very long text.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as a signed 64-bit integer.

    ASCII letters are lower-cased; words are what white space (space, tab to
    carriage return) separates. A text with fewer than ``words`` words is one
    shingle; without any word, or NULL, its fingerprint is zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    span = min(words, len(tokens))
    starts = np.concatenate(([0], ends[:-span])).tolist()
    stops = (ends[span - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), _AT_ONCE):
        part = zip(starts[i : i + _AT_ONCE], stops[i : i + _AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fingerprint, content)`` of every row; ``content`` is a hash of the exact text."""

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return documents.select(
        id_col, F.pandas_udf(prints, "long")(F.col(text_col)).alias("fingerprint"), F.xxhash64(text_col).alias("content")
    )


def _close_links(nodes: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits of each other."""
    ball = [F.col("f"), *(F.col("f").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64))]
    points = nodes.select("f", F.explode(F.array(*ball)).alias("point"))
    # At most 65 fingerprints meet at a point, so no window grows with the data.
    pairs = points.select(F.min("f").over(Window.partitionBy("point")).alias("a"), F.col("f").alias("b"))
    return pairs.where("a != b").distinct()


def _far_links(nodes: DataFrame) -> DataFrame:
    """Links at exactly three bits between fingerprints ``f`` whose known group ``g`` differs."""
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("f", 32).alias("value")),
        F.struct(F.lit(1).alias("half"), F.col("f").bitwiseAND(F.lit(0xFFFFFFFF)).alias("value")),
    )
    entries = nodes.select("f", "g", F.explode(halves).alias("h")).select("f", "g", "h.half", "h.value")
    flips = F.array(*(F.lit(1 << b).cast("long") for b in range(32)))
    ball = F.when(
        F.bit_count("value") % 2 == 0,
        F.concat(F.array("value"), F.transform(flips, lambda x: F.col("value").bitwiseXOR(x))),
    ).otherwise(F.array("value"))
    probes = entries.select(F.col("f").alias("q"), F.col("g").alias("qg"), "half", F.explode(ball).alias("value"))
    near = (F.col("q") != F.col("f")) & (F.bit_count(F.col("q").bitwiseXOR(F.col("f"))) == MAX_BITS)
    found = probes.join(entries, (probes["half"] == entries["half"]) & (probes["value"] == entries["value"]) & near & (F.col("qg") != F.col("g")))
    return found.select(F.least("qg", "g").alias("a"), F.greatest("qg", "g").alias("b")).distinct()


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``(fingerprint, component)`` for fingerprints that reach another one within three bits."""
    nodes = materialize(prints.select(F.col("fingerprint").alias("f")).where("f is not null").distinct(), "fingerprints")
    close = materialize(connected_components(_close_links(nodes)), "close")
    grouped = nodes.join(close, nodes["f"] == close["node"], "left").select("f", F.coalesce("component", "f").alias("g"))
    grouped = materialize(grouped, "groups")
    joined = connected_components(_far_links(grouped))
    whole = grouped.join(joined, grouped["g"] == joined["node"], "left")
    return whole.select(F.col("f").alias("fingerprint"), F.coalesce("component", "g").alias("component"))


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: one row per input row, with its group's smallest id.

    A document without a near duplicate is its own group. Texts without a word
    (NULL, empty, blank) share fingerprint zero and link like any other. Rows
    without an id belong to the group of their text but never name it; a group
    of such rows alone has a NULL ``component_id``. Other columns are ignored,
    and no rows give no rows.
    """
    prints = materialize(with_fingerprints(documents, id_col, text_col, words), "prints")
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    groups = least.join(link_fingerprints(prints), "fingerprint")
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    # The second key lets Spark split the partition of a text copied very often.
    named = groups.join(names, "component").select("fingerprint", (F.col("fingerprint") % 2).alias("part"), "component_id")
    named = materialize(named, "named")
    rows = prints.withColumn("part", F.col("fingerprint") % 2)
    return rows.join(named, ["fingerprint", "part"]).select(id_col, "fingerprint", "component_id")


def keep_one_of_each_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS
) -> DataFrame:
    """The documents without near duplicates of each other: of each group one row with the smallest id stays.

    Rows are told apart by id and text, so rows of different groups may share an
    id without harm. Rows without an id cannot stand for a group: of each distinct
    text among them one row stays. Columns are those of ``documents``.
    """
    named = documents.where(F.col(id_col).isNotNull())
    prints = materialize(with_fingerprints(named, id_col, text_col, words), "prints")
    first = F.struct(F.col(id_col).alias("kept_id"), F.col("content").alias("kept_content"))
    best = prints.groupBy("fingerprint").agg(F.min(first).alias("best")).join(link_fingerprints(prints), "fingerprint")
    kept = best.groupBy("component").agg(F.min("best").alias("best")).select("best.kept_id", "best.kept_content")
    rows = named.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.struct(*named.columns).alias("row"))
    rows = rows.join(kept, (rows["id"] == kept["kept_id"]) & (rows["content"] == kept["kept_content"]), "left_semi")
    # What is left of a group are copies of one row, or rows that differ in other columns.
    one = rows.groupBy("id", "content").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*")
    return one.unionByName(documents.where(F.col(id_col).isNull()).dropDuplicates([text_col]))


def documents_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near duplicates."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
