"""Passages in which a text repeats itself: all maximal runs of words with a smallest period.

A run of period q holds two multiples of q next to each other, so comparing the
words at all neighbouring multiples of q, for every q, misses none; over all
periods this harmonic grid has n log n places. From each match the run is grown
to both sides by longest common extensions.

An extension compares at most a dozen words, until both places have come to
sampled ones: the samples form a difference cover, which any two places reach
after the same number of words. Only suffixes at samples are sorted; how much two
of them have in common is a minimum over the sorted ones between them.

Many texts are searched at once, one after the other in one array, with a word of
its own after each, which no run can contain.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_WORDS = 12
# Every difference modulo 13 is one between two of these numbers.
_COVER = np.array([0, 1, 3, 9])
_CYCLE = 13
# Per pair of remainders: words until both places are samples.
_TO_SAMPLE = np.array(
    [[min(t for t in range(_CYCLE) if (a + t) % _CYCLE in _COVER and (b + t) % _CYCLE in _COVER) for b in range(_CYCLE)] for a in range(_CYCLE)]
)
_SAMPLE_NUMBER = np.searchsorted(_COVER, np.arange(_CYCLE))
# Texts are searched together up to so many words, and places of the grid so many at a time.
_WORDS_AT_ONCE = 1 << 19
_PLACES_AT_ONCE = 1 << 20


def _padded(words: np.ndarray) -> np.ndarray:
    """The words, followed by different ones that occur nowhere else."""
    return np.concatenate((words, words.max(initial=-1) + 1 + np.arange(3 * _CYCLE)))


def _common_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are the same, counted up to ``most``."""
    same = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for t in range(int(most.max(initial=0))):
        left = left[most[left] > t]
        left = left[words[a[left] + t] == words[b[left] + t]]
        same[left] += 1
    return same


def _ranked(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``values[low:high]`` per query, from a sparse table of which one level is held at a time."""
    level = np.frexp(high - low)[1] - 1
    out = np.empty(len(low), values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        now = np.flatnonzero(level == k)
        out[now] = np.minimum(values[low[now]], values[high[now] - (1 << k)])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


class CommonExtensions:
    """Answers how many words two places of an array have in common, for many pairs at once."""

    def __init__(self, words: np.ndarray):
        self._words = words = _padded(words)
        cycles = len(words) // _CYCLE - 1
        samples = (np.arange(cycles)[:, None] * _CYCLE + _COVER).ravel()
        # Rank the samples by their next words, a cycle of them at first, then twice as many each time.
        size = int(words.max()) + 1
        keys, range_ = words[samples], size
        for t in range(1, _CYCLE):
            if range_ > (1 << 62) // size:
                keys = _ranked(keys)
                range_ = int(keys.max()) + 1
            keys, range_ = keys * size + words[samples + t], range_ * size
        ranks = [_ranked(keys)]
        step = len(_COVER)
        while ranks[-1].max() + 1 < len(samples):
            after = np.zeros(len(samples), np.int64)
            after[:-step] = ranks[-1][step:] + 1
            ranks.append(_ranked(ranks[-1] * (len(samples) + 1) + after))
            step *= 2
        self._rank = ranks.pop()
        order = np.argsort(self._rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for ranks_of in reversed(ranks):
            step //= 2
            same = ranks_of[a] == ranks_of[b]
            a += same * step
            b += same * step
            common += same * (step // len(_COVER) * _CYCLE)
        self._common = common + _common_words(words, samples[a], samples[b], np.full(len(a), _CYCLE))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        few = _TO_SAMPLE[a % _CYCLE, b % _CYCLE]
        common = _common_words(self._words, a, b, few)
        far = np.flatnonzero(common == few)
        ranks = [self._rank[x // _CYCLE * len(_COVER) + _SAMPLE_NUMBER[x % _CYCLE]] for x in (a[far] + few[far], b[far] + few[far])]
        common[far] += _range_minimum(self._common, np.minimum(*ranks), np.maximum(*ranks))
        return common


def _grid(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``a`` and periods ``q``, ascending, where ``a`` is a multiple of ``q`` and has the same word as ``a + q``.

    Texts come longest first, so those long enough for a period are the first ones.
    """
    ends = np.cumsum(sizes + 1) - 1
    places, periods, held = [], [], 0
    texts = len(sizes)
    for q in range(1, int(sizes.max(initial=0)) // 2 + 1):
        while sizes[texts - 1] < 2 * q:
            texts -= 1
        end = ends[texts - 1]
        found = np.flatnonzero(words[: end - q : q] == words[q:end:q])
        if len(found):
            places.append(found * q)
            periods.append(np.full(len(found), q))
            held += len(found)
        if held >= _PLACES_AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _repeat_needed(q: np.ndarray, min_words: int) -> np.ndarray:
    """How many words in a row must equal the one a period later."""
    return np.maximum(q, min_words - q)


def _promising(words: np.ndarray, sizes: np.ndarray, min_words: int) -> np.ndarray:
    """Which texts may have a run, judged by the next few words around each match."""
    forward, backward = _padded(words), _padded(words[::-1])
    starts = np.cumsum(sizes + 1) - sizes - 1
    promising = np.zeros(len(sizes), bool)
    for a, q in _grid(words, sizes):
        few = np.full(len(a), _CYCLE)
        after = _common_words(forward, a, a + q, few)
        before = _common_words(backward, len(words) - a, len(words) - a - q, few)
        may = (after + before >= _repeat_needed(q, min_words)) | (after == _CYCLE) | (before == _CYCLE)
        promising[np.searchsorted(starts, a[may], "right") - 1] = True
    return promising


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Per text, given as numbers of its words, its runs as rows ``(start, length, period)`` by start, then period.

    A run is as long as it can be, at least ``min_words`` words and twice its
    smallest period. Time grows with n log n, memory with n.
    """
    runs = [np.empty((0, 3), np.int64)] * len(texts)
    for search_all in (False, True):
        order = sorted((i for i, t in enumerate(texts) if t is not None and len(t) >= min_words), key=lambda i: -len(texts[i]))
        if not order:
            return runs
        own = max(int(texts[i].max()) for i in order) + 1
        words = np.concatenate([x for n, i in enumerate(order) for x in (texts[i], [own + n])])
        sizes = np.array([len(texts[i]) for i in order])
        if not search_all:
            keep = {i for i, p in zip(order, _promising(words, sizes, min_words), strict=True) if p}
            texts = [t if i in keep else None for i, t in enumerate(texts)]
    after, before = CommonExtensions(words), CommonExtensions(words[::-1])
    found = np.empty((0, 3), np.int64)
    for a, q in _grid(words, sizes):
        right = after(a, a + q)
        left = before(len(words) - a, len(words) - a - q)
        long = right + left >= _repeat_needed(q, min_words)
        a, q, right, left = a[long], q[long], right[long], left[long]
        found = np.concatenate((found, np.stack((a - left, left + q + right, q), axis=1)))
        # A run is found at each of its multiples, and again with multiples of its period; the first is the smallest.
        found = found[np.sort(np.unique(found[:, 0] * (len(words) + 1) + found[:, 1], return_index=True)[1])]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    starts = np.cumsum(sizes + 1) - sizes - 1
    bounds = np.searchsorted(found[:, 0], [*starts, len(words)])
    for n, i in enumerate(order):
        runs[i] = found[bounds[n] : bounds[n + 1]] - [starts[n], 0, 0]
    return runs


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut down to its first period, words joined by one space."""
    if len(runs):
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(cover[:-1]) == 0).tolist())
    return b" ".join(words)


def with_periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id_col, n_words, runs, collapsed)`` per row: the runs of its text, and the text without the repeats.

    Words are what ASCII white space separates, compared exactly. ``runs`` holds
    ``start`` (a word's number from 0), ``length`` and ``period`` by start, then
    period. ``collapsed`` has the words that no run contains after its first
    period, joined by one space. A NULL text has no words. Repeated rows and rows
    without an id are treated like any other; other columns are left out.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType(
        [
            T.StructField(id_col, documents.schema[id_col].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", T.ArrayType(run)),
            T.StructField("collapsed", T.StringType()),
        ]
    )

    def search(ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        coded = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in texts]
        runs = find_runs(coded, min_words)
        fields = np.concatenate([np.empty((0, 3), np.int64), *runs]).T
        each = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=["start", "length", "period"])
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        collapsed = [without_repeats(t, r).decode("utf-8", "surrogatepass") for t, r in zip(texts, runs, strict=True)]
        columns = [pa.array(ids, id_type), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(offsets, each)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(collapsed, pa.string())], names=schema.names)

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, id_type = [], [], 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                held += len(texts[-1])
                if held >= _WORDS_AT_ONCE:
                    yield search(ids, texts, id_type)
                    ids, texts, held = [], [], 0
        if ids:
            yield search(ids, texts, id_type)

    return documents.select(id_col, text_col).mapInArrow(search_all, schema)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of :func:`with_periodic_runs` its number of runs, the longest run, and digests of runs and text."""

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.shorter")).alias("length"),
        "longest.period",
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
