"""Near-duplicate groups against a comparison of every two small texts."""

import random
import re
from itertools import combinations

import pytest

from hirelake.llm import ngram_join


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[top(i)] = top(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(rows[i][0])
    least = {k: min((x for x in v if x is not None), default=None) for k, v in groups.items()}
    return sorted(((rows[i][0], len(sets[i]), least[top(i)]) for i in range(len(rows))), key=str)


def made_up(seed):
    """Invented texts: chains of edited copies, exact copies, a passage that all share, and odd ones."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    rows = []
    for _ in range(12):
        text = draw.choices(vocabulary, k=draw.randint(20, 200))
        for _ in range(draw.randint(1, 9)):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
        rows.append(passage + "\n" + " ".join(text))
    rows += [None, "", " \t\n", "one", "ONE", "one two three", "one  two\tthree", " ", "x" * 3_000_000, passage, passage]
    return [(i * 3 + 5, x) for i, x in enumerate(rows)] + [(None, passage), (5, rows[0]), (5, rows[0]), (None, "alone of all its kind, without an id")]


@pytest.mark.parametrize("words, percent, seed", [(4, 85, 1), (5, 80, 2)])
def test_groups_are_those_of_all_pairs(spark, words, percent, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as id").repartition(5)
    found = ngram_join.near_duplicate_groups(docs, words=words, percent=percent).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, words, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicate_groups(docs).collect() == []


def test_copies_with_deleted_words_do_not_become_all_pairs(spark, monkeypatch):
    """Most of these copies aren't similar to each other, but each is to one with fewer words deleted."""
    draw, words = random.Random(6), [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(words))]
    for i in range(1, 700):
        gone = draw.sample(range(60), draw.randint(1, 3))
        rows.append((i, " ".join(w for k, w in enumerate(words) if k not in gone)))
    compared, counts = ngram_join._compared, []

    def counted(docs, pairs, words):
        counts.append(pairs.count())
        return compared(docs, pairs, words)

    monkeypatch.setattr(ngram_join, "_compared", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = ngram_join.near_duplicate_groups(docs, words=4, percent=85).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 4, 85)
    assert sum(counts) < 3 * len(rows)
