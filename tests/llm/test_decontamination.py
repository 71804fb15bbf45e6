import random

import pytest

from sessionflow.llm.decontamination import Pattern, PassageFinder, find_passages, normalized, pieces, without_passages


def _plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_distance_equals_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 120)))
        assert Pattern(item).distance(text) == _plain_distance(item, text)


def test_finder_equals_distance_to_the_whole_text():
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "kmt" for b in "aeo" for c in ("rin", "lo", "st")]
    items = [" ".join(rng.choices(words, k=12)) for _ in range(20)]
    finder = PassageFinder(enumerate(items), 0.08)
    for item in items * 5:
        edited = list(item)
        for _ in range(rng.randint(0, 9)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "qq"])
        text = " ".join(rng.choices(words, k=30)) + "".join(edited) + " ".join(rng.choices(words, k=30))
        want = {i: d for i, t in enumerate(items) if (d := _plain_distance(t, text)) <= int(0.08 * len(t))}
        assert dict(finder(text)) == want


def test_pieces_cover_the_item():
    assert "".join(p for _, p in pieces("abcdefghij", 3)) == "abcdefghij"


@pytest.fixture()
def tables(spark):
    item = "The quick committee of nine small otters wrote down every rule of the river before the evening bell."
    near = item.replace("nine", "nina").replace("river", "rivers").upper().replace(" ", "\n", 3)
    docs = [(1, f"x {item} y"), (2, near), (3, None), (4, ""), (5, item[:50]), (None, item), (1, f"x {item} y"), (6, "long " * 50_000 + item)]
    return (
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, edits int"),
        spark.createDataFrame([(7, item), (8, None), (9, " "), (7, item)], "item_id long, text string"),
    )


def test_exact_near_and_odd_rows(tables):
    docs, items = tables
    got = sorted(map(tuple, find_passages(docs, items).collect()), key=str)
    assert got == sorted([(1, 7, 0), (2, 7, 2), (None, 7, 0), (1, 7, 0), (6, 7, 0)] * 2, key=str)
    clean = without_passages(docs, items)
    assert clean.columns == docs.columns and sorted(r[0] for r in clean.collect()) == [3, 4, 5]


def test_empty_tables(tables):
    docs, items = tables
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).count() == 0
    assert without_passages(docs, items.limit(0)).count() == docs.count()


def test_normalized():
    assert normalized(None) == "" and normalized(" A\n b\t") == "a b"
