import random

from pyspark.sql import functions as F

from hirelake.llm import language
from hirelake.llm.tables import read


def longest_phrases(sample, text):
    """The number of phrases, by trying every length."""
    count = at = 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at : at + n + 1] in sample:
            n += 1
        count, at = count + 1, at + n
    return count


def test_phrases_are_the_longest_substrings():
    import numpy as np

    draw = random.Random(3)
    samples = {name: "".join(draw.choices(letters, k=300)) for name, letters in (("a", "abcab "), ("b", "abdde "))}
    model = language.built({k: [v[:200], v[200:]] for k, v in samples.items()})
    texts = ["".join(draw.choices("abcde xq", k=n)) for n in (0, 1, 7, 255, 256)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = language.parsed(model, data, np.cumsum([0, *map(len, texts)]))
    for i, text in enumerate(texts):
        for j, sample in enumerate(samples.values()):
            if text:
                assert found[i, j] == longest_phrases(f"{sample[:200]}\0{sample[200:]}", text)


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    model = language.train(docs.where("doc_id % 5 != 0"))
    known = language.identified(model, spark, "text")
    held = docs.where("doc_id % 5 = 0").select("lang", known.alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in held) > 0.97 * len(held)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !?",), ("日本語",), ("the and of there " * 90_000,)], "text string").coalesce(1)
    found = [r[0] for r in odd.select(known).collect()]
    assert [x["lang"] for x in found[:3]] == ["und"] * 3 and [x["score"] for x in found[:3]] == [0.0] * 3
    assert found[3]["lang"] != "und" and found[4]["lang"] == "en"
    assert all(0 <= x["score"] <= 1 for x in found)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(None, "text"), ("en", None)], "lang string, text string")
    model = language.train(rows)
    assert [r[0]["lang"] for r in rows.select(language.identified(model, spark, "text")).collect()] == ["und", "und"]


def test_copies_of_a_text_teach_once(spark):
    """Made-up words. The text with the lowest hash, which is drawn first, has many copies."""
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(40)]
    rows = spark.createDataFrame([("x", t) for t in texts], "lang string, text string")
    lowest = rows.orderBy(F.xxhash64("text")).limit(1)
    copied = rows.union(lowest.crossJoin(spark.range(300)).select("lang", "text"))
    sizes = [[m.size for m in language.train(x)] for x in (rows, copied)]
    assert sizes[0] == sizes[1]


def test_every_labelled_language_is_learned(spark):
    """Made-up languages, each of words of its own, and one in another script that has the fewest rows."""
    draw = random.Random(7)
    words = {f"l{k:02}": ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(12)] for k in range(70)}
    words["zz"] = ["".join(draw.choices("αβγδεζηθ", k=6)) for _ in range(12)]
    text = lambda name: " ".join(draw.choices(words[name], k=30))
    rows = [(name, text(name)) for name in words for _ in range(3 if name == "zz" else 4)]
    models = language.train(spark.createDataFrame(rows, "lang string, text string"))
    held = spark.createDataFrame([(name, text(name)) for name in words], "lang string, text string").coalesce(1)
    found = held.select("lang", language.identified(models, spark, "text").alias("found")).collect()
    assert [r["found"]["lang"] for r in found] == list(words)
    assert all(r["found"]["bits"] < 6 for r in found)
