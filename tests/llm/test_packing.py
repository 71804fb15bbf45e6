import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm.packing import pack_documents, packed_documents, share_lengths
from sessionflow.llm.tokens import token_packer

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _sequences(rows):
    by = defaultdict(list)
    for r in rows:
        by[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    return by


def _check_layout(rows, capacity):
    """Sequences have no gaps and no overlap; returns tokens held and padded."""
    held = padded = 0
    for places in _sequences(rows).values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
        held += at
        padded += 0 if at & (at - 1) == 0 else capacity - at
    return held, padded


def test_round_trip_and_layout(spark):
    # Invented texts: empty, missing, repeated, very long, and with unusual characters.
    texts = [None, "", "a", "it's we'll  do\n\n it²  ½ กข \U0001f600", "word " * 30_000, "same text", "same text", "end <|endoftext|> start"]
    docs = spark.createDataFrame(
        [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "x", "y")],
        "doc_id long, text string, ids string, offset string",
    )
    rows = pack_documents(docs.coalesce(1), TOKENIZER).collect()
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(TOKENIZER)
    got = defaultdict(dict)
    for r in rows:
        got[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] + len(r["ids"]) // 4 <= r["doc_tokens"]
    for i, t in [*enumerate(texts), (None, "no id")]:
        want = [*tok.encode(t or "", add_special_tokens=False).ids, 0]
        assert [x for s in sorted(got[i]) for x in got[i][s]] == want
    held, padded = _check_layout(rows, 1024)
    assert held == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert padded <= held * 0.01


def test_checksums_equal_those_of_the_tokenizer(spark, sf0001):
    import zlib

    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(TOKENIZER)
    texts = dict(map(tuple, spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()))
    ids = {d: np.array([*tok.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for d, t in texts.items()}
    rows = packed_documents(spark, sf0001).collect()
    assert {r["doc_id"] for r in rows} == set(ids)
    for r in rows:
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, TOKENIZER).count() == 0


def test_capacity_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, capacity=1000)


def test_share_lengths_add_up_and_waste_little():
    for n in range(1024):
        lengths = share_lengths(n, 1024)
        assert sum(lengths) == n and len(lengths) <= 4
        assert all(1024 - (1024 // x) * x <= 64 for x in lengths)


def test_remembered_pieces_equal_the_tokenizer(spark, sf0001):
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if r[0]]
    packer = token_packer(TOKENIZER)
    assert all(packer(t) == packer._encode(t) for t in texts)


def test_documents_pack_with_little_padding(spark, sf0001):
    rows = packed_documents(spark, sf0001).withColumn("ids", F.expr("repeat('0000', int(length))")).collect()
    held, padded = _check_layout(rows, 1024)
    assert padded <= 0.01 * held
    assert {r["doc_id"] for r in rows} == {r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
