import hashlib
import random
import re
import string

from sessionflow.llm.secret_scan import document_secrets, find_secrets, known_secrets, redact_secrets, text_p_value, unknown_strings

# All credentials here are made up for the test.
ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _plain(text):
    text = text or ""
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def test_known_forms_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["password", "Token", "api_KEY", "apikey", "ſecret", "=", ":", " ", '"', "'", "abc", "secret=abcdef", "AKIA", "AKIAQ7Z2",
             "0a1b2c3d", "é", "\U0001f600", "xyzxyz", "\n", "."]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert known_secrets(text) == _plain(text)


def test_documents_equal_plain_patterns(spark, sf001):
    texts = dict(map(tuple, spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()))
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = _plain(texts[r["doc_id"]])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == k for s in want) for k in ("assign", "access", "hex")]
        assert set(filter(None, written.split(","))) <= set(r["spans"].split(","))


def test_random_strings_are_told_from_words():
    rng = random.Random(4)
    symbols = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(symbols, k=40)) for _ in range(200)]
    words = ["internationalizationandlocalization", "Donaudampfschifffahrtsgesellschaft", "a" * 40, "abcdefghijklmnopqrstuvwxyz012345",
             "the-quick-brown-fox-jumps-over-the-lazy-dog", "CONFIGURATION_MANAGER_DEFAULT_SETTINGS"]
    assert sum(text_p_value(k) < 1e-4 for k in keys) > 180
    assert all(text_p_value(w) > 1e-3 for w in words)


def test_long_strings_beside_known_forms():
    rng = random.Random(8)
    parts = ["password=", "0a1b2c3d4e5f6a7b8c9d0e1f2a3b", "AKIA" + "Q7" * 9, "Zy3" * 8, "word", " ", " ", "+"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        known = known_secrets(text)
        long = [m.span() for m in re.finditer("[A-Za-z0-9+/_-]{20,}=*", text)]
        want = [(a, b) for a, b in long if not any(a < end and start < b for _, start, end in known)]
        assert [s[:2] for s in unknown_strings(text, known)] == want


def test_odd_rows_and_redaction(spark):
    rng = random.Random(6)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=48))
    rows = [(1, None), (2, ""), (3, f"é my password = hunter22 and {key} end"), (3, "plain words"), (None, "x" * 200_000), (4, "token: 0a1b2c3d4e5f6a7b8c9d0e1f2a3b")]
    docs = spark.createDataFrame([(i, t, 7, "mine") for i, t in rows], "doc_id long, text string, n_chars long, spans string")
    found = {(r["doc_id"], tuple((s["kind"], s["start"], s["end"]) for s in r["spans"])) for r in find_secrets(docs).collect()}
    assert found == {(1, ()), (2, ()), (3, (("assign", 5, 24), ("random", 29, 77))), (3, ()), (None, ()), (4, (("assign", 0, 35), ("hex", 7, 35)))}
    clean = {r["text"]: r["n_chars"] for r in redact_secrets(docs).collect()}
    assert clean == {None: 7, "": 0, "é my [SECRET] and [SECRET] end": 30, "plain words": 11, "x" * 200_000: 200_000, "[SECRET]": 8}
    assert find_secrets(docs.limit(0)).count() == 0 and redact_secrets(docs.limit(0)).columns == docs.columns
