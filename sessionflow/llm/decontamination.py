"""Find benchmark passages in training documents, also slightly edited ones.

Pigeonhole edit matching: an item that occurs with at most k edits, cut into
k + 1 pieces, has at least one piece without an edit. One automaton looks for
the pieces of all items at once while a document is read; only around a hit is
the edit distance computed, with Myers' bit-parallel algorithm.

The items are the query set: they go to the executors in blocks of bounded
size, each block with one pass over the documents. Documents are never
shuffled, and one document's work does not depend on any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.sources.tables import load

# Edits allowed per character of an item. Pieces have about 1 / ERROR_RATE characters.
ERROR_RATE = 0.08
# Characters of items searched for in one pass; an automaton takes some hundred bytes for each.
BLOCK_CHARS = 1_000_000


def normalized(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length, with their offsets."""
    n = edits + 1
    for i in range(n):
        a, b = i * len(item) // n, (i + 1) * len(item) // n
        yield a, item[a:b]


class Pattern:
    """One item, prepared for distances to any part of a text."""

    def __init__(self, item: str):
        self.item = item
        self.places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(item):
            self.places[c] |= 1 << i
        self.places = dict(self.places)

    def distance(self, text: str) -> int:
        """Least edits that turn the item into some substring of ``text``."""
        if self.item in text:
            return 0
        size = len(self.item)
        every, last = (1 << size) - 1, 1 << (size - 1)
        up, down, score = every, 0, size
        best = size
        for c in text:
            same = self.places.get(c, 0)
            vertical = same | down
            horizontal = (((same & up) + up) ^ up) | same
            rises = down | (every & ~(horizontal | up))
            falls = up & horizontal
            if rises & last:
                score += 1
            elif falls & last:
                score -= 1
                if score < best:
                    best = score
            rises = (rises << 1) & every
            falls = (falls << 1) & every
            up = falls | (every & ~(vertical | rises))
            down = rises & vertical
        return best


class PassageFinder:
    """Searches texts for a block of items ``(id, normalized text)``."""

    def __init__(self, items: Iterable[tuple[object, str]], error_rate: float):
        import ahocorasick

        self.patterns = []
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (item_id, item) in enumerate(items):
            edits = int(error_rate * len(item))
            self.patterns.append((item_id, Pattern(item), edits))
            for offset, piece in pieces(item, edits):
                owners[piece].append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in owners.items():
            self.automaton.add_word(piece, (len(piece), where))
        if owners:
            self.automaton.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[object, int]]:
        """``(item id, edits)`` of every item that occurs in the normalized ``text``."""
        if not self.patterns:
            return
        starts: dict[int, list[int]] = defaultdict(list)
        for end, (length, where) in self.automaton.iter(text):
            for number, offset in where:
                starts[number].append(end + 1 - length - offset)
        for number, found in starts.items():
            item_id, pattern, edits = self.patterns[number]
            best = edits + 1
            # Parts of the text that overlap are read once.
            begin = stop = None
            for start in [*sorted(found), None]:
                if start is not None and stop is not None and start - edits <= stop:
                    stop = start + len(pattern.item) + edits
                    continue
                if stop is not None:
                    best = min(best, pattern.distance(text[max(0, begin) : stop]))
                    if best == 0:
                        break
                if start is not None:
                    begin, stop = start - edits, start + len(pattern.item) + edits
            if best <= edits:
                yield item_id, best


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters; the driver holds one at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(item_col, text_col).toLocalIterator():
        if item := normalized(text):
            block.append((item_id, item))
            size += len(item)
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """``(id_col, item_col, edits)``: every benchmark item found in every document.

    An item is found if some part of the document equals it up to
    ``error_rate`` edits per character, ignoring case and the kind of white
    space. Items and documents that are NULL, empty or blank match nothing.
    Repeated documents and repeated items give repeated rows; other columns are
    ignored.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, documents.schema[id_col].dataType),
            T.StructField(item_col, benchmark.schema[item_col].dataType),
            T.StructField("edits", T.IntegerType()),
        ]
    )

    def search(items: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(items, error_rate)
            for batch in batches:
                rows = [
                    (doc, *hit)
                    for doc, text in zip(batch.iloc[:, 0].astype(object), batch.iloc[:, 1], strict=True)
                    for hit in finder(normalized(text))
                ]
                yield pd.DataFrame(rows, columns=schema.names)

        return documents.select(id_col, text_col).mapInPandas(run, schema)

    found = [search(block) for block in _blocks(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def _contains_any(items: list[tuple[object, str]], error_rate: float):
    """A column function: whether a text contains any of the items."""

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(items, error_rate)
        for texts in batches:
            yield pd.Series([next(finder(normalized(t)), None) is not None for t in texts], dtype=bool)

    return F.pandas_udf(found, "boolean")


def without_passages(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no benchmark item is found, by the rules of :func:`find_passages`."""
    clean = documents
    for items in _blocks(benchmark, "item_id", "text"):
        clean = clean.where(~_contains_any(items, error_rate)(F.col(text_col)))
    return clean


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document, with the edits between them."""
    return find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
