import random
import re
from collections import Counter

from hirelake.llm import quality


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "\x0b a\x0cb \r\n a\x0cb ", "é# ü|<x>\n\né# ü|<x>", "a b c d e " * 3, "a " * 7, "\xa0   x", "w " * 30_000]
    texts += [" ".join(draw.choices("abc", k=n)).replace("c a", "c\na") for n in range(4, 60)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string").repartition(3)
    for r in quality.counted(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == by_hand(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_thresholds_follow_the_group(spark):
    """Invented texts: in one source symbols are normal, in another they stand out."""
    draw = random.Random(6)
    prose = lambda mark: " ".join(f"w{draw.randrange(10**6)}" + mark * (draw.random() < 0.9) for _ in range(60))
    rows = [(i, "en", "tables", prose("|")) for i in range(150)] + [(1000 + i, "en", "news", prose("")) for i in range(150)]
    rows += [(2000, "en", "news", prose("|")), (2001, "en", "small", prose("")), (2002, None, None, prose("||||")), (2003, "en", "news", None), (2003, "en", "news", "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string").selectExpr("*", "1 as n", "2 as symbols", "3 as N_WORDS", "4 as kept", "5 as language", "6 as row", "7 as _text")
    found = quality.judged(docs)
    assert found.columns == ["doc_id", "lang", "source", "n", "symbols", "language", "row", "_text", *quality.COUNTS, "base_failed", "kept"]
    found = found.collect()
    assert sorted(r["doc_id"] for r in found if not r["kept"]) == [2000, 2003, 2003]
    assert sum(r["base_failed"] for r in found) == 2 and len(found) == len(rows)


def test_thresholds_change_smoothly_with_the_size_of_a_group(spark):
    """A text with some symbols fails in a large group without any, and passes in a small one of a language that has them."""
    prose = lambda i, mark: " ".join(f"w{i}x{k}{mark if k % 2 else ''}" for k in range(30))
    kept = []
    for size in (5, 19, 20, 21, 99, 100, 101, 1000):
        rows = [(i, "en", "other", prose(i, "||" if i % 2 else "")) for i in range(400)]
        rows += [(1000 + i, "en", "clean", prose(i, "")) for i in range(size)] + [(-1, "en", "clean", prose(5, "|"))]
        found = quality.judged(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"))
        kept.append(found.where("doc_id = -1").first()["kept"])
    assert kept == sorted(kept, reverse=True) and kept[0] and not kept[-1]
    assert kept[1] == kept[2] == kept[3] and kept[4] == kept[5] == kept[6]


def test_small_languages_use_the_thresholds_of_all_texts(spark):
    """Invented texts in languages of 20 texts each; one text is full of symbols."""
    prose = lambda i, mark: " ".join(f"w{i}x{k}{mark}" for k in range(30))
    rows = [(i, f"l{i % 3}", "web", prose(i, "")) for i in range(60)] + [(99, "l0", "web", prose(99, "||||"))]
    found = quality.judged(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()
    assert [r["doc_id"] for r in found if not r["kept"]] == [99] and len(found) == 61


def test_empty_table(spark):
    assert quality.judged(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
