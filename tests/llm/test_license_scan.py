import random
import re

from sessionflow.llm.license_scan import NOTICES, NoticeFinder, document_licenses, find_licenses


def _plain(text):
    def words(t):
        return re.findall(r"[^\W_]+", (t or "").lower())

    def parts(w, size):
        return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}

    all_words, found = words(text), {}
    own = {size: parts(all_words, size) for size in range(1, 6)}
    for name, notice, needs in NOTICES:
        size = min(5, len(words(notice)))
        wanted = parts(words(notice), size)
        share = len(wanted & own[size]) / len(wanted)
        if name == "MIT" and size == 4:
            share = float(re.search(r"\bspdx license identifier mit(?! 0\b)\b", " ".join(all_words)) is not None)
        if share >= 0.8 and all(parts(words(n), 5) <= own[5] for n in needs):
            found[name] = max(found.get(name, 0), share)
    return found


def test_notices_among_other_words():
    rng, finder = random.Random(8), NoticeFinder(NOTICES)
    texts = []
    for _ in range(400):
        name, notice, _ = rng.choice(NOTICES)
        other = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(90))) for _ in range(2)]
        text = f"{other[0]} {notice.upper()} {other[1]}"
        assert name in _plain(text)
        texts += [text, None]
    assert list(finder(texts)) == [_plain(t) for t in texts]


def test_documents_equal_exact_containment(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {(r[0], name) for r in texts for name in _plain(r[1])}
    assert want and {(r[0], r[1]) for r in document_licenses(spark, sf001).collect()} == want


def test_every_notice_gives_its_own_licence_only():
    assert list(NoticeFinder(NOTICES)(n.text for n in NOTICES)) == [{n.license: 1.0} for n in NOTICES]


def test_usual_headers_of_related_licences():
    gpl2 = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version."""
    lgpl = gpl2.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1")
    texts = {
        gpl2: {"GPL-2.0"},
        gpl2.replace("version 2", "version 3"): {"GPL-3.0"},
        lgpl: {"LGPL-2.1"},
        f"{gpl2}\n{lgpl}": {"GPL-2.0", "LGPL-2.1"},
        "SPDX-License-Identifier: MIT-0": {"MIT-0"},
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: MIT-0": {"MIT", "MIT-0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "SPDX-License-Identifier: GPL-2.0-only": {"GPL-2.0"},
    }
    assert [set(found) for found in NoticeFinder(NOTICES)(texts)] == list(texts.values())


def test_notices_shorter_than_a_shingle(spark):
    texts = ["All rights reserved.", "some words\nALL RIGHTS RESERVED", "all rights", "reserved.", "# SPDX-License-Identifier: MIT", None, "all rights are reserved"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(0, "All-Rights-Reserved", 1.0), (1, "All-Rights-Reserved", 1.0), (4, "MIT", 1.0)]


def test_odd_rows(spark):
    notice, long_notice = (next(t for name, t, _ in NOTICES if name == "MIT" and t.startswith(start)) for start in ("Released", "Permission"))
    rows = [(1, None), (2, ""), (3, notice), (3, notice), (None, "x " * 300_000 + notice), (4, "four words are here"), (5, long_notice.replace("hereby", ""))]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, license string")
    got = sorted(((r[0], r[1]) for r in find_licenses(docs).collect()), key=str)
    assert got == sorted([(3, "MIT"), (3, "MIT"), (None, "MIT"), (5, "MIT")], key=str)
    assert find_licenses(docs.limit(0)).count() == 0 and find_licenses(docs, []).count() == 0
