import random

import numpy as np
import pyarrow as pa

from hirelake.llm import text_bytes, toxicity

WORDS = 32


def made_up(count, seed):
    """Invented texts; the toxic ones hold made-up insults, some only by their stem."""
    draw = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "ra", "so", "ti", "ü", "né"]
    rows = []
    for i in range(count):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(draw.randint(5, 300))]
        if i % 3 == 0:
            for _ in range(draw.randint(1, 4)):
                words[draw.randrange(len(words))] = draw.choice(["Grumpf!", "zwerx" + draw.choice(syllables)])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_windows_cover_every_word():
    texts = ["", "one", " ".join(f"w{i}" for i in range(100)), "a, B", " ".join("x" * 33)]
    data, ends = text_bytes.joined(pa.array(texts))
    found = toxicity.windows(data, ends)
    none = len(found.begin) - 1
    assert np.bincount(found.text, minlength=5).tolist() == [0, 1, 6, 1, 2]
    assert len(set(found.places[found.text == 2].ravel()) - {none}) == 100
    assert ((found.places[found.text == 2] != none).sum(1)).tolist() == [32] * 5 + [20]


def test_gradients_are_those_of_small_changes():
    draw = np.random.default_rng(1)
    sizes = {"enter": (2, toxicity.INPUTS, 3 * toxicity.UNITS), "turn": (2, toxicity.UNITS, 3 * toxicity.UNITS), "base": (2, 3 * toxicity.UNITS), "look": (2 * toxicity.UNITS,), "say": (2 * toxicity.UNITS,), "bias": (1,)}
    weights = {name: draw.standard_normal(size) * 0.5 for name, size in sizes.items()}
    words = np.vstack([draw.standard_normal((6, toxicity.INPUTS)), np.zeros(toxicity.INPUTS)])
    places = draw.integers(0, 7, (5, WORDS))
    places[:, 0] = 0
    places.sort(axis=1)  # words first, then places without one
    toxic = np.array([1, 0, 1, 0, 0])

    def loss():
        output = toxicity._read(weights, words, places)[0]
        return np.mean(np.log1p(np.exp(output)) - toxic * output)

    found, to_words = toxicity._gradients(weights, words, places, toxic)
    for name, at in [("enter", (1, 3, 20)), ("enter", (0, 2, 5)), ("turn", (0, 2, 9)), ("turn", (1, 4, 21)), ("base", (1, 1)), ("look", (3,)), ("say", (11,)), ("bias", (0,)), ("words", (2, 5))]:
        table, slope = (words, to_words) if name == "words" else (weights[name], found[name])
        kept = table[at]
        table[at] = kept + 1e-3
        higher = loss()
        table[at] = kept - 1e-3
        assert abs((higher - loss()) / 2e-3 - slope[at]) < 1e-4, name
        table[at] = kept


def test_finds_held_out_texts(spark):
    rows = made_up(900, 3)
    odd = [(9000, None, 1), (9001, "", 0), (9002, " ,.!", 1), (9003, "bade " * 200_000, 0), (None, "Grumpf", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label int").selectExpr("*", "'x' as toxic", "1 as id", "2 as piece").repartition(3)
    labels = docs.select("doc_id", docs["label"].alias("toxic"))
    network = toxicity.train(docs, labels.where("doc_id % 4 != 2"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.scored(network, spark, "text")).collect()}
    held_out = [(scores[i] >= 0.3, toxic == 1) for i, _, toxic in rows if i % 4 == 2]
    assert np.mean([found == toxic for found, toxic in held_out]) > 0.95
    assert all(0 <= x <= 1 for x in scores.values())
    assert max(scores[9000], scores[9001], scores[9002], scores[9003]) < 0.3


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    network = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.scored(network, spark, "text")).first()[0] < 1e-9
    assert docs.limit(0).select(toxicity.scored(network, spark, "text")).collect() == []
