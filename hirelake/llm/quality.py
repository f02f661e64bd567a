"""Quality rules with thresholds that each language and source sets for itself, by DataFrame functions alone.

Counts of every text are stored once. Quantile sketches of three measures are
built for each language and source, merged for each language, and once more for
all texts. The smaller a group, the more its thresholds lean on the wider ones. A text fails if a
measure lies far outside of what its group usually has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import bounded, stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each measure, and how far over the group's upper fence a text must be to fail.
MARGINS = {"symbols": 0.05, "repeated_lines": 0.3, "word_length": 1.0}


def counted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words in place of the text.

    Words are runs of anything but space and the control characters 9 to 13.
    Repeated are words in five-word windows that the text has twice or more, and
    lines with a word that equal an earlier one. A null counts as empty.
    """
    others = [c for c in docs.columns if c != text]
    found = docs.select(*others, F.coalesce(text, F.lit("")).alias("_text"))
    inner = F.btrim("_text", F.lit(" \t\n\x0b\x0c\r"))
    found = found.withColumn("_words", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE + "+")))
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window))
    found = found.withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    found = found.select(
        *others, F.size("_words").cast("long").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"), "_windows")
    # Only a text with a repeated window needs its windows in order.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    found = found.select(*others, "n_words", "word_chars", "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
                         (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), F.when(repeats, placed).alias("_placed"))
    same = lambda x, i: F.coalesce(F.get("_placed", i)["window"] == x["window"], F.lit(False))
    twice = F.filter("_placed", lambda x, i: same(x, i + 1) | same(x, F.when(i > 0, i - 1).otherwise(-1)))
    found = found.withColumn("_at", F.when(F.col("_placed").isNotNull(), F.sort_array(F.transform(twice, lambda x: x["at"])))).drop("_placed")
    covered = F.aggregate(
        F.transform("_at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def judged(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source", prior: int = 20) -> DataFrame:
    """The rows with their counts, ``base_failed`` and ``kept`` in place of the text.

    base_failed: under 10 words, or over 20 % of them repeated. kept: not so,
    and no measure over its group's fence, three times the distance between the
    quartiles above the upper one, by its margin. A group's fence is the mean of its
    own, which weighs as much as the group has texts, and its language's, which weighs
    as much as ``prior`` texts; a language's is made up likewise with that of all texts.
    Null languages and sources are groups of their own. A column of the input
    with the name of a result is replaced.
    """
    results = [*COUNTS, "base_failed", "kept"]
    others = F.struct(*(c for c in docs.columns if c != text and c.lower() not in results))
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = counted(docs.select(others.alias("row"), group(language).alias("language"), group(source).alias("source"), F.col(text).alias("text")))
    rows = stored(rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    measures = {"symbols": F.try_divide("n_symbols", "word_chars"), "repeated_lines": F.try_divide("n_dup_lines", "n_lines"), "word_length": F.try_divide("word_chars", "n_words")}
    some = rows.where("n_words > 0")

    groups = stored(some.groupBy("language", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m.cast("double")).alias(name) for name, m in measures.items())))
    languages = groups.groupBy("language").agg(F.sum("n").alias("n_all"), *(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in measures))
    whole = languages.agg(*(F.kll_merge_agg_double(f"{name}_all").alias(f"{name}_whole") for name in measures))
    fences = groups.join(languages, "language").crossJoin(F.broadcast(whole)).select("language", "source", *(_blended(name, prior).alias(f"{name}_fence") for name in measures))
    over = lambda name: F.coalesce(measures[name] > F.col(f"{name}_fence") + MARGINS[name], F.lit(False))
    verdict = ~(F.col("base_failed") | over("symbols") | over("repeated_lines") | over("word_length"))
    return rows.join(bounded(stored(fences)), ["language", "source"], "left").select("row.*", *COUNTS, "base_failed", verdict.alias("kept"))


def _blended(name: str, prior: int) -> Column:
    share = lambda n: F.col(n) / (F.col(n) + prior)
    wider = share("n_all") * _fence(f"{name}_all") + (1 - share("n_all")) * _fence(f"{name}_whole")
    return share("n") * _fence(name) + (1 - share("n")) * wider


def _fence(sketch: str) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + 3 * (high - low)
