"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves and each half is quantised with its own
codebook, so K centroids per half make K * K fine cells. A query sorts the
centroids of both halves by inner product and visits their pairs best first,
taken from a heap, until the cells seen hold enough vectors; those are
reranked with exact products.

Vectors lie on shelves of limited size: one shelf holds the lists of several
first-half centroids, or a part of one long list. A query is sent once to each
shelf that it needs.

How many vectors are enough is measured: on the training sample, the share of
vectors that has to be seen to find ``RECALL`` of the true neighbours. Data
with clusters needs few cells, data without any structure needs most of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.sources.tables import load
from sessionflow.sources.workspace import materialize

NEIGHBOURS = 20
RECALL = 0.95
# Vectors that the codebooks and the stopping rule are fitted to, at most. All vectors are indexed.
TRAINING_VECTORS = 20_000
_CALIBRATION_QUERIES = 400
_TRAINING_PER_CENTROID = 8
_MOST_CENTROIDS = 256
# Second-half centroids that a search takes at a time.
_RUN = 8
# Numbers in the vectors of one shelf, which are held in memory together (16 MB).
_SHELF_NUMBERS = 2_000_000
_SLACK = 1e-9


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(0).choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        code = _nearest(x, centres)
        count = np.bincount(code, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, code, x)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Codebooks of both halves, vectors per cell, and the number of vectors a search has to see."""

    first: np.ndarray
    second: np.ndarray
    cells: np.ndarray
    enough: float

    @property
    def cut(self) -> int:
        return self.first.shape[1]

    def codes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _nearest(x[:, : self.cut], self.first), _nearest(x[:, self.cut :], self.second)

    def visit(self, query: np.ndarray) -> np.ndarray:
        """For each first-half centroid the least second-half product among its cells seen (infinite: none).

        The second-half centroids are taken in runs of neighbours by product.
        The heap holds the next run of every first-half centroid, and runs leave
        it by the falling sum of their best cell. Those seen beside one
        first-half centroid are always the best ones, so one bound tells them.
        """
        a, b = (self.first @ query[: self.cut]).tolist(), self.second @ query[self.cut :]
        by_b = np.argsort(-b, kind="stable")
        starts = np.arange(0, len(b), _RUN)
        rows = np.add.reduceat(self.cells[:, by_b], starts, axis=1).tolist()
        best, least = b[by_b[starts]].tolist(), b[by_b[np.minimum(starts + _RUN, len(b)) - 1]]
        heap = [(-x - best[0], one, 0) for one, x in enumerate(a)]
        heapq.heapify(heap)
        seen, reached = 0, [-1] * len(a)
        while heap and seen < self.enough:
            _, one, run = heap[0]
            reached[one] = run
            seen += rows[one][run]
            if run + 1 < len(best):
                heapq.heapreplace(heap, (-a[one] - best[run + 1], one, run + 1))
            else:
                heapq.heappop(heap)
        return np.append(least, np.inf)[reached]

    def shelves(self) -> tuple[list[list[int]], list[int], list[int]]:
        """``(lists on each shelf, first shelf of each list, number of shelves of each list)``."""
        room = max(1, _SHELF_NUMBERS // (self.cut + self.second.shape[1]))
        lists, first, parts, used = [], [], [], room
        for one, rows in enumerate(self.cells.sum(1).tolist()):
            if used + rows > room:
                parts.append(max(1, math.ceil(rows / room)))
                first.append(len(lists))
                lists += [[one] for _ in range(parts[-1])]
                used = rows
            else:
                parts.append(1)
                first.append(len(lists) - 1)
                lists[-1].append(one)
                used += rows
        return lists, first, parts


def share_to_see(index: MultiIndex, sample: np.ndarray, neighbours: int, recall: float) -> float:
    """Share of the vectors that queries see, best cells first, before ``recall`` of the neighbours is found."""
    one, two = index.codes(sample)
    cell = one * len(index.second) + two
    size = np.bincount(cell, minlength=len(index.first) * len(index.second))
    shares = []
    for i in range(0, len(sample), max(1, len(sample) // _CALIBRATION_QUERIES)):
        q = sample[i]
        best = np.argsort(-(sample @ q), kind="stable")[: neighbours + 1]
        best = best[best != i]
        order = np.argsort(-np.add.outer(index.first @ q[: index.cut], index.second @ q[index.cut :]).ravel(), kind="stable")
        seen = np.empty(len(order))
        seen[order] = np.cumsum(size[order])
        shares.append(seen[cell[best]] / len(sample))
    return float(np.quantile(np.concatenate(shares), recall))


def fit_index(vectors: DataFrame, neighbours: int, recall: float, limit: int) -> MultiIndex:
    """Fit to a sample of ``vectors(id, v)`` chosen by id, then count all vectors by cell."""
    rows = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(limit).select("v").toPandas()["v"]
    sample = np.vstack(sample.to_numpy()).astype(float)
    cut = max(1, sample.shape[1] // 2)
    k = min(_MOST_CENTROIDS, math.ceil(len(sample) / _TRAINING_PER_CENTROID))
    second = _k_means(sample[:, cut:], k) if cut < sample.shape[1] else np.zeros((1, 0))
    index = MultiIndex(_k_means(sample[:, :cut], k), second, np.zeros((k, len(second)), np.int64), 0)
    index.enough = max(share_to_see(index, sample, neighbours, recall) * rows, 10 * neighbours)
    return index


def _coded(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                one, two = index.codes(np.vstack(batch["v"].to_numpy()).astype(float))
                yield batch.assign(one=one.astype("int32"), two=two.astype("int32"))

    return vectors.mapInPandas(run, "id long, v array<double>, one int, two int")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` of the vectors that can be compared, in double precision.

    Left out are rows without an id, and vectors that are NULL, empty, zero or
    hold a NULL or a value that is not finite. If lengths differ, the most
    frequent one counts (of equally frequent ones the longest).
    """
    v = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        "id is not null and v is not null and exists(v, x -> x != 0)"
        " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (sizes["n"] if sizes else 0))


def nearest_neighbours(
    table: DataFrame,
    is_query,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
    limit: int = TRAINING_VECTORS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the best rows found for each row where ``is_query(id)`` holds.

    ``score`` is the inner product; equal ones rank by the smaller id. A row is
    never its own neighbour. Queries with fewer candidates get all of them.
    Vectors that cannot be compared (see :func:`usable_vectors`) take no part.
    """
    spark = table.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    vectors = materialize(usable_vectors(table, id_col, vector_col), "vectors")
    if vectors.isEmpty():
        return spark.createDataFrame([], result)
    # Of equal vectors only the smallest ids can be among the neighbours of anything. Spark applies
    # such a limit before it shuffles, so a vector that is repeated very often is no hot spot.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates = vectors.withColumn("place", place).where(F.col("place") <= neighbours + 1).drop("place")
    candidates = materialize(candidates, "candidates")

    index = fit_index(candidates, neighbours, recall, limit)
    coded = materialize(_coded(candidates, index), "coded")
    for r in coded.groupBy("one", "two").count().collect():
        index.cells[r["one"], r["two"]] = r["count"]
    shelves, first_shelf, parts = index.shelves()
    # No neighbour is worse than the best ones that the search sees among a few known rows.
    known = candidates.orderBy(F.xxhash64("id"), "id").limit(limit).toPandas()
    known_ids, known_vectors = known["id"].to_numpy(), np.vstack(known["v"].to_numpy()).astype(float)
    known_one, known_two = index.codes(known_vectors)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query_id, v in zip(batch["id"], batch["v"], strict=True):
                bounds = index.visit(v) - _SLACK
                seen = (index.second @ v[index.cut :])[known_two] >= bounds[known_one]
                products = (known_vectors @ v)[seen & (known_ids != query_id)]
                least = -math.inf if len(products) < neighbours else np.partition(products, -neighbours)[-neighbours] - _SLACK
                for shelf, lists in enumerate(shelves):
                    if np.isfinite(bounds[lists]).any():
                        rows.append((shelf, 1, query_id, v, -1, -1, bounds[lists], least))
            yield pd.DataFrame(rows, columns=["shelf", "kind", "id", "v", "one", "two", "bounds", "least"])

    shape = "shelf int, kind int, id long, v array<double>, one int, two int, bounds array<double>, least double"
    probes = vectors.where(is_query(F.col("id"))).mapInPandas(probe, shape)
    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts), F.col("one") + 1)).cast("int")
    entries = coded.select(
        (F.element_at(F.lit(first_shelf), F.col("one") + 1) + part).alias("shelf"), F.lit(0).alias("kind"), "id", "v", "one", "two",
        F.lit(None).cast("array<double>").alias("bounds"), F.lit(0.0).alias("least"),
    )

    def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, shelf = None, [], None
        for batch in batches:
            for key, rows in batch.groupby("shelf", sort=True):
                if key != at:
                    at, held, shelf = key, [], None
                own = rows[rows["kind"] == 0]
                if len(own):
                    held.append(own)
                asked = rows[rows["kind"] == 1]
                if not len(asked) or (shelf is None and not held):
                    continue
                if shelf is None:
                    entry = pd.concat(held)
                    place = np.searchsorted(shelves[key], entry["one"].to_numpy())
                    shelf = entry["id"].to_numpy(), np.vstack(entry["v"].to_numpy()), place, entry["two"].to_numpy()
                    held = []
                yield _best(asked, *shelf, index, neighbours)

    found = (
        entries.unionByName(probes)
        .repartition("shelf")
        .sortWithinPartitions("shelf", "kind")
        .mapInPandas(rerank, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _best(
    asked: pd.DataFrame, ids: np.ndarray, matrix: np.ndarray, place: np.ndarray, two: np.ndarray, index: MultiIndex, neighbours: int
) -> pd.DataFrame:
    """The best rows of one shelf for each query, among the cells that it visits."""
    queries, bounds = np.vstack(asked["v"].to_numpy()), np.vstack(asked["bounds"].to_numpy())
    query_ids, leasts, found = asked["id"].to_numpy(), asked["least"].to_numpy(), []
    for i in range(0, len(queries), 128):
        q, own, least = queries[i : i + 128], query_ids[i : i + 128], leasts[i : i + 128]
        visited = (q[:, index.cut :] @ index.second.T)[:, two] >= bounds[i : i + 128][:, place]
        # One product of whole matrices costs less than picking the visited rows of every query.
        products = np.where(visited & (own[:, None] != ids), q @ matrix.T, -np.inf)
        if len(ids) > neighbours:
            least = np.maximum(least, np.partition(products, -neighbours, axis=1)[:, -neighbours] - _SLACK)
        row, column = np.nonzero((products >= least[:, None]) & (products > -np.inf))
        # Summed row by row, so that equal vectors get equal scores.
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": (q[row] * matrix[column]).sum(1)}))
    return pd.concat(found)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    return nearest_neighbours(load(spark, data_dir, "embeddings"), lambda i: i % 20 == 0)
