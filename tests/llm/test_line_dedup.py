"""Repeated lines: equality with a plain model, and the runs that decide which document keeps a line."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sessionflow.llm import line_dedup
from sessionflow.sources.tables import load

_WHITE = " \t\n\v\f\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, min_documents=3, min_chars=20):
    holders = defaultdict(list)
    for n, (doc, text) in enumerate(rows):
        for key in {x.strip(_WHITE).translate(_LOWER) for x in (text or "").split("\n")}:
            if doc is not None and len(key) >= min_chars:
                holders[key].append(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = []
        for x in lines:
            ids = holders.get(x.strip(_WHITE).translate(_LOWER), [])
            if doc is None or len(ids) < min_documents or max(ids) == doc:
                stay.append(x)
        out.append((doc, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=repr)


def test_odd_rows_equal_a_plain_model(spark):
    rng = random.Random(3)
    # Made-up lines: repeats in other case, with white space, non-ASCII letters and just under the length.
    pool = [f"Footer number {i} of this site" for i in range(9)] + ["ÄÖÜ" * 6 + "a", "ÄÖÜ" * 6 + "ab", "short", "", "   "]
    rows = [(None, None), (1, None), (2, ""), (None, pool[0]), (7, pool[0]), (7, pool[0])]
    for doc in range(10, 70):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 6))]
        rows.append((doc, "\n".join(rng.choice([x, x.upper() if x.isascii() else x, f"\t{x} \r"]) for x in lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("keys", F.lit(1))
    for batches in (1, 4, 7):
        got = line_dedup.without_repeated_lines(docs, batches=batches)
        assert got.columns == ["doc_id", "text", "id", "keys", "n_lines", "n_dropped"]
        got = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
        assert sorted(map(tuple, got), key=repr) == _plain(rows)
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_whole_table_equals_a_plain_model(spark, sf0001):
    rows = [tuple(r) for r in load(spark, sf0001, "documents").select("doc_id", "text").collect()]
    expected = [(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, m in _plain(rows)]
    got = line_dedup.documents_without_repeated_lines(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and sum(r[2] for r in got) > 0


def test_runs_are_merged_by_level_and_not_shuffled(spark):
    runs = line_dedup.LineRuns(spark)
    try:
        for n in range(7):
            lines = spark.range(n * 5, n * 5 + 10).select(F.col("id").cast("string").cast("binary").alias("key"), F.lit(n).alias("keeper"))
            runs.add(runs.unseen(lines))
        assert [len(level) for level in runs._levels] == [1, 1, 1]
        keepers = {int(r["key"]): r["keeper"] for r in runs.all().collect()}
        assert keepers == {i: max(0, i // 5 - 1) for i in range(40)}
        plan = runs.unseen(lines)._jdf.queryExecution().executedPlan().toString()
        # Only the new lines are dealt out; each run is read bucket by bucket.
        assert plan.count("Exchange") == 1 and plan.count("SortMergeJoin") == 3 and "LeftAnti" in plan
    finally:
        runs.close()
