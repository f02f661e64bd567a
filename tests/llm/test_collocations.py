import random
import re
from collections import Counter

from hirelake.llm import collocations


def brute_force(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        many = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in many.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside.get(p[i:j], 0), a)
        scored = []
        for p, a in many.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up():
    """Invented texts in three languages with set phrases, one of them in a third of all rows."""
    draw = random.Random(5)
    vocabulary = [f"W{i}é" if i % 5 == 0 else f"w{i}" for i in range(40)]
    phrases = [" ".join(draw.choices(vocabulary, k=draw.randint(2, 6))) for _ in range(15)]
    rows = []
    for i in range(500):
        parts = [draw.choice(phrases) if draw.random() < 0.4 else draw.choice(vocabulary) for _ in range(draw.randint(0, 40))]
        text = "".join(x + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for x in parts)
        rows.append((draw.choice(["en", "de", None]), text + ("the same line everywhere" if i % 3 == 0 else "")))
    return rows + [("en", None), (None, ""), ("fr", "."), ("und", "w1 w2 w1 w2"), ("en", "same same same same same same")] * 2 + [("de", "x" * 1_500_000)]


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as id", "'x' as word", "2 as n").repartition(4)
    assert sorted(map(tuple, collocations.collocations(docs, least=10, top=60).collect())) == brute_force(rows, 10, 60)
    # Small groups, so that frequent words are split by the words after them, and a bitmap with many false hits.
    for name, value in {"BUDGET": 200, "BITS": 10}.items():
        monkeypatch.setattr(collocations, name, value)
    assert sorted(map(tuple, collocations.collocations(docs, least=10, top=60).collect())) == brute_force(rows, 10, 60)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
