import numpy as np

from sessionflow.llm.vector_index import embedding_neighbours, nearest_neighbours


def test_recall_against_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    ids, x = table["vec_id"].to_numpy(), np.vstack(table["embedding"].to_numpy()).astype(float)
    rows = embedding_neighbours(spark, f"{data_root}/sf0.1").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0} and all(len(v) == 20 for v in got.values())
    hits = 0
    for q, found in got.items():
        products = x @ x[ids == q][0]
        products[ids == q] = -np.inf
        hits += len({i for i, _ in found} & set(ids[np.argsort(-products)[:20]].tolist()))
        scores = [s for _, s in found]
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(scores, [products[ids == i][0] for i, _ in found], atol=1e-12)
    assert hits / (20 * len(got)) >= 0.9


def test_odd_rows_ties_and_small_tables(spark):
    rows = [(i, [1.0, 0.5, 0.25]) for i in range(40, 70)]  # equal vectors: ties go to the smaller id
    rows += [(0, [1.0, 0.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 0.0]), (5, [float("nan"), 1.0, 0.0]),
             (6, [float("inf"), 1.0, 0.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0, 1.0]), (20, [-1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<float>, rank int, score double")
    got = nearest_neighbours(table, lambda i: i % 20 == 0).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by.setdefault(r["query_id"], []).append(r["vec_id"])
    assert by == {0: list(range(40, 60)), 20: [0, *range(40, 59)], 40: list(range(41, 61)), 60: list(range(40, 60))}
    few = nearest_neighbours(table.where("vec_id in (0, 20, 45)"), lambda i: i % 20 == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in few) == [(0, 1, 45), (0, 2, 20), (20, 1, 0), (20, 2, 45)]
    assert nearest_neighbours(table.limit(0), lambda i: i % 20 == 0).count() == 0
