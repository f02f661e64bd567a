import math
import random
from collections import Counter

from hirelake.llm import mixing


def corpus(spark):
    sizes = {"web": 900, "books": 150, "code": 60, None: 30}
    rows = [(i, s, f"{s} {i} " + "w " * (i % 7 + 5)) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows + [(1, "void", None), (2, "void", ""), (1003, "web", None)], "doc_id long, source string, text string")


def test_every_row_is_taken_and_the_scarcest_source_repeats_as_often_as_allowed(spark):
    docs = corpus(spark).selectExpr("*", "1 as tokens", "2 as name", "3 as mix")
    rows = mixing.mix(docs, repeats=3.0, block_tokens=2000).collect()
    assert len({(r["source"], r["doc_id"]) for r in rows}) == docs.count()
    tokens = {}
    for r in rows:
        tokens[r["source"]] = tokens.get(r["source"], 0) + r["mix"]["tokens"]
    weights = {r["source"]: r["mix"]["weight"] for r in rows}
    assert math.isclose(sum(weights.values()), 1, abs_tol=1e-6)
    for source, weight in weights.items():
        assert math.isclose(tokens[source] / sum(tokens.values()), weight, abs_tol=0.01)
    scarce = [r for r in rows if r["source"] is None]
    assert len(scarce) in (90, 89) and max(r["mix"]["copy"] for r in scarce) == 3
    blocks = max(r["mix"]["block"] for r in rows) + 1
    for block in range(blocks):
        web = sum(r["mix"]["tokens"] for r in rows if r["mix"]["block"] == block and r["source"] == "web")
        assert abs(web * blocks / tokens["web"] - 1) < 0.35


def test_blocks_hold_their_budget_in_order(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice("aab"), "w " * draw.randint(1, 60)) for i in range(6000)] + [(-1, "a", "the same row")] * 3000
    found = [r["mix"] for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5), block_tokens=20_000).collect()]
    sums = Counter()
    for x in found:
        sums[x["block"]] += x["tokens"]
    assert len(sums) >= 8 and sorted(sums) == list(range(len(sums)))
    assert all(abs(sums[k] - 20_000) < 1000 for k in range(len(sums) - 1)) and sums[len(sums) - 1] < 21_000
    assert [x["block"] for x in sorted(found, key=lambda x: x["place"])] == sorted(x["block"] for x in found)
    assert len({x["place"] for x in found}) == len(found)


def test_budget_and_entropy(spark):
    rows = mixing.mix(corpus(spark), entropy=0.9, repeats=1e9, budget=4000).collect()
    weights = {r["source"]: r["mix"]["weight"] for r in rows if r["mix"]["weight"]}
    even = -sum(w * math.log(w) for w in weights.values()) / math.log(len(weights))
    assert math.isclose(even, 0.9, abs_tol=1e-3)
    assert abs(sum(r["mix"]["tokens"] for r in rows) - 4000) < 100


def test_odd_tables(spark):
    assert mixing.mix(spark.createDataFrame([], "source string, text string")).collect() == []
    one = mixing.mix(spark.createDataFrame([("a", "x y")] * 3, "source string, text string")).collect()
    assert [(r["mix"]["tokens"], r["mix"]["copy"], r["mix"]["weight"]) for r in one] == [(2, 1, 1.0)] * 3
