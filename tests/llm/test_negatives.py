import numpy as np

from hirelake.llm import negatives


def brute_force(rows, divisor):
    """Every pair of rows compared in plain Python."""
    good = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in good:
        if anchor % divisor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for i, other, w in good if i != anchor and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            out += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def test_equals_all_pairs(spark, monkeypatch):
    for name, value in {"AT_ONCE": 20, "ROWS": 100, "POINTS": 7}.items():
        monkeypatch.setattr(negatives, name, value)
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((12, 21)) / 5
    vectors = np.float32(centres[draw.integers(0, 12, 900)] + 0.15 * draw.standard_normal((900, 21)))
    vectors[300:360] = vectors[300]  # ties
    rows = [(i * 3, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, draw.integers(0, 4, 900), strict=True))]
    rows += [(6000, None, 1), (6010, [float("nan")] * 21, 1), (6020, [None] + [1.0] * 20, 1), (6030, [], 1), (6040, [0.5] * 21, None)]
    rows += [(6050, [0.0] * 21, 2), (6060, [0.5, 0.5], 1), (6061, [0.25, 0.5], 1), (6062, [0.25, 0.49], 2), (6070, [-9.0] * 21, 7), (6071, [-9.0] * 20 + [8.0], 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as id", "2 as rank").repartition(3)
    found = negatives.hard_negatives(table, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)
    assert negatives.hard_negatives(table.limit(0), "true").collect() == []
