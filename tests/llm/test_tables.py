import random

from hirelake.llm.tables import lowest


def test_lowest_of_common_and_rare_keys(spark):
    draw = random.Random(5)
    rows = [(key, draw.randrange(-(2**63), 2**63)) for key, n in (("common", 20_000), ("some", 150), ("rare", 3)) for _ in range(n)]
    found = lowest(spark.createDataFrame(rows, "key string, draw long"), "key", 50)
    expected = {(key, rank, value) for key in ("common", "some", "rare") for rank, value in enumerate(sorted(v for k, v in rows if k == key)[:50], 1)}
    assert {(r["key"], r["rank"], r["draw"]) for r in found.collect()} == expected
    assert lowest(spark.createDataFrame([], "key string, draw long"), "key", 50).collect() == []
