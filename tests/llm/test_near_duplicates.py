import random
import re

import pytest
import xxhash

from sessionflow.llm.components import connected_components
from sessionflow.llm.near_duplicates import (
    documents_by_group,
    fingerprint,
    keep_one_of_each_group,
    link_fingerprints,
    near_duplicate_groups,
)


def _brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


def _plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "A b\x0bc D\xa0e f", "É x Y z z z z z", "w " * 500])
def test_fingerprint_equals_plain_definition(text):
    assert fingerprint(text) % 2**64 == _plain_fingerprint(text)


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    values = {0, -1, 1 << 62}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            x = centre
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])):
                x ^= 1 << b
            values.add(x - (1 << 64) if x >> 63 else x)
    chain = 12345  # neighbours exactly three bits apart, each flipping bits of both halves
    for i in range(10):
        chain ^= 1 << i | 1 << (20 + i) | 1 << (40 + i)
        values.add(chain)
    nodes = sorted(values)
    want = _brute_components(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    got = link_fingerprints(spark.createDataFrame([(v,) for v in nodes], "fingerprint long")).collect()
    groups = {r["fingerprint"]: r["component"] for r in got}
    assert len(got) == len(nodes)
    assert all((groups[a] == groups[b]) == (want[a] == want[b]) for a in nodes for b in nodes)


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(8, 7), (9, 9), (None, 3), (200, 150), (150, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {150: 150, 200: 150}


def test_groups_with_odd_rows(spark):
    # Invented texts; the extra columns share names with the operator's own.
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, None), (8, " "), (8, " "), (None, text), (1, "quite different words here"), (4, "one")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, fingerprint int, component int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 8), (8, 8), (8, 8), (None, 3), (1, 1), (4, 4)], key=str)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([3, 8, 1, 4, None], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0 and keep_one_of_each_group(docs.limit(0)).count() == 0


def test_groups_that_share_an_id_keep_their_own_text(spark):
    # Invented texts, each under two ids of which one is the same.
    a, z = ("one text about boats and the sea", "another text on trains and rails")
    docs = spark.createDataFrame([(5, z), (7, z), (5, a), (3, a)], "doc_id long, text string")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect())) == [(3, a), (5, z)]
    docs = spark.createDataFrame([(5, z), (5, z), (5, a), (8, a)], "doc_id long, text string")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect())) == sorted([(5, z), (5, a)])


def test_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    prints = {r[0]: _plain_fingerprint(r[1]) for r in docs}
    want = _brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r[0]: (r[1], r[2]) for r in documents_by_group(spark, sf0001).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
