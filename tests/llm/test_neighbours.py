import numpy as np

from hirelake.llm import neighbours


def test_against_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((20, 24))
    vectors = (centres[draw.integers(0, 20, 1500)] + 0.4 * draw.standard_normal((1500, 24))).astype(np.float32).astype(float)
    vectors[200:800] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] + [1.0] * 23), (5080, []), (None, [9.0] * 24), (5100, [1.0, 2.0])]
    found = {}
    for r in neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, answers in found.items():
        scores = vectors @ vectors[q]
        assert sorted(answers) == list(range(1, 21))
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:20]
        hits += len({i for i, _ in answers.values()} & set(best))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in answers.values())
    assert hits >= 0.97 * 20 * len(found)


def test_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(rows, "vec_id = 0").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert neighbours.nearest(rows.limit(0), "true").collect() == []
