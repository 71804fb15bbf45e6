"""Periodic runs equal those found by comparing every word with every later one."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionflow.llm.periodic_runs import CommonExtensions, find_runs, run_digests, with_periodic_runs


def _plain(words):
    """All runs by brute force: every stretch that equals itself one period later; the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        x = 0
        while x + q < len(words):
            start = x
            while x + q < len(words) and words[x] == words[x + q]:
                x += 1
            length = x - start + q
            if x > start and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            x += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts(seed):
    rng = random.Random(seed)
    for _ in range(rng.randint(1, 12)):
        n, kinds = rng.choice([0, 1, 11, 12, 13, 40, 150]), rng.choice([1, 2, 3, 50])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n > 20 and rng.random() < 0.6:
            a = rng.randrange(n)
            p = rng.randint(1, max(1, (n - a) // 3))
            words[a:] = [words[a + i % p] for i in range(n - a)]
        yield words


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_brute_force(seed):
    texts = list(_texts(seed))
    runs = find_runs([np.array(t, np.int64) for t in texts])
    assert [sorted(map(tuple, r.tolist())) for r in runs] == [_plain(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=120), st.data())
def test_common_extensions(words, data):
    places = st.integers(0, len(words) - 1)
    a, b = data.draw(places), data.draw(places)
    if a == b:
        return
    n = next((t for t in range(len(words)) if max(a, b) + t >= len(words) or words[a + t] != words[b + t]), len(words))
    assert CommonExtensions(np.array(words, np.int64))(np.array([a]), np.array([b]))[0] == n


def test_documents(spark):
    # Made-up texts: one repeats three words, one is very long, others have few words, none, or no text at all.
    chorus = "la la lo " * 5
    long_text = " ".join(f"w{i % 7000}" for i in range(30_000))
    rows = [(1, f"intro {chorus}outro"), (2, long_text), (3, "one two"), (4, " \n"), (5, None), (None, chorus), (1, "x " * 11), (1, "x " * 12)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, runs string")
    got = {(r["doc_id"], r["n_words"]): r for r in with_periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    assert [tuple(x) for x in got[1, 17]["runs"]] == [(1, 15, 3)] and got[1, 17]["collapsed"] == "intro la la lo outro"
    assert [tuple(x) for x in got[2, 30_000]["runs"]] == [(0, 30_000, 7000)]
    assert got[3, 2]["runs"] == [] and got[3, 2]["collapsed"] == "one two"
    assert got[1, 11]["runs"] == [] and got[1, 12]["collapsed"] == "x"
    digests = {r["doc_id"]: r for r in run_digests(with_periodic_runs(docs.where("doc_id > 1"))).collect()}
    facts = ("n_runs", "start", "length", "period", "exponent_milli")
    assert tuple(digests[2][c] for c in facts) == (1, 0, 30_000, 7000, 4285)
    assert tuple(digests[5][c] for c in facts) == (0, None, None, None, None)
    assert digests[2]["runs_sha256"] == hashlib.sha256(b"0,30000,7000\n").hexdigest()
    assert digests[5]["runs_sha256"] == digests[5]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert with_periodic_runs(docs.limit(0)).count() == 0
