"""Collocations: phrases whose words occur together far more often than their parts do elsewhere.

The phrases of all texts are counted in suffix trees, split vertically by how they
begin. Every word starts a suffix, cut off after the longest phrase asked for.
Suffixes that begin alike belong to one group. The number of groups follows from a
memory budget, and where one word begins more suffixes than a group may hold,
its next word decides too. Each group builds its own subtree, in sorted order, and
reads the count of every phrase from the leaves below it.

A phrase is no more frequent than any two neighbouring words in it. So words and
word pairs are counted first, and a suffix ends before the first rare pair. What
is known to be frequent is passed to the tasks as a bitmap of fixed size. Its false
hits cost work, not correctness.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm import text_bytes
from hirelake.llm.tables import stored

#: Suffixes in a group (about 50 MB).
BUDGET = 1_000_000
#: Word pairs that are counted together (about 100 MB).
PAIRS = 8_000_000
#: Slices in which a language's phrases are ranked at first.
SLICES = 64
#: Words that a task counts at once before it passes their counts on.
WORDS = 2_000_000
#: Bits of the bitmap of frequent words or pairs: 2**27 take 16 MB.
BITS = 27
UNKNOWN = "und"

_BYTE = np.arange(256)
_ENDS_PIECE = np.isin(_BYTE, [*b".,;:!?", *range(10, 14)])
_BETWEEN = _ENDS_PIECE | np.isin(_BYTE, [*b" \t"])
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_TURN = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 4, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language by score.

    A-Z count as a-z. Texts end their pieces at ``. , ; : ! ?`` and line breaks, and a
    phrase lies within one piece. Candidates are phrases of 2 to ``longest`` words
    that occur ``a >= least`` times. Cut in two at its weakest place, a candidate's
    first part occurs ``l`` and its rest ``r`` times; the score is
    floor(2000000 * a / (l + r)). A candidate within a longer one that occurs at least
    ``percent`` % as often is left out. ``n`` counts all words of the language. Ties
    go to the more frequent phrase, then to the first in byte order.

    Rows without language count as ``und``; null and empty texts add nothing; a
    repeated row counts each time.
    """
    docs = docs.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    counted = stored(docs.mapInArrow(_word_counts, "lang string, id long, n long").groupBy("lang", "id").agg(F.sum("n").alias("n")))
    totals, words = counted.where("id is null").select("lang", "n"), counted.where(f"id is not null and n >= {least}")
    size = totals.agg(F.sum("n")).first()[0] or 0
    frequent = share(_bitmap(words))
    parts = 1 << max(0, -(-size // PAIRS) - 1).bit_length()
    pairs = docs.mapInArrow(lambda batches: _pair_counts(batches, frequent.value, parts), "part int, places array<int>, counts array<int>")
    pairs = stored(pairs.groupBy("part").applyInArrow(lambda group: _frequent_pairs(group, least), "id long, n long"))
    joint = share(_bitmap(pairs))
    hot = share([np.sort(x.where(f"n > {BUDGET // 4}").select("id").toArrow().column("id").to_numpy()) for x in (words, pairs)])
    suffixes = pairs.agg(F.sum("n")).first()[0] or 0
    fields = "part long, shown int, " + ", ".join(f"w{k} long" for k in range(longest)) + ", n long"
    groups = docs.mapInArrow(lambda batches: _suffixes(batches, frequent.value, joint.value, hot.value, longest, -(-suffixes // BUDGET)), fields).groupBy("part")
    lists = "id long, length int, words array<long>, firsts array<long>, rests array<long>, inner array<long>, a long"
    nodes = groups.applyInArrow(lambda group: _subtree(group, longest, least), lists)
    same = [F.first(c).alias(c) for c in ("length", "words", "firsts", "rests", "inner")]
    phrases = stored(nodes.groupBy("id").agg(*same, F.sum("a").alias("a")).where(f"a >= {least}"))

    counts = phrases.select("id", F.col("a").alias("n")).unionByName(words.select("id", "n"))
    cuts = phrases.select("id", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("k", "cut")).select("id", "a", "k", "cut.*")
    for side, part in (("l", "firsts"), ("r", "rests")):
        cuts = cuts.join(counts.select(F.col("id").alias(part), F.col("n").alias(side)), part)
    wide = lambda x: F.col(x).cast("decimal(38,0)")
    cuts = cuts.withColumn("a2", wide("a") * 2_000_000).withColumn("both", (wide("l") + wide("r")).cast("decimal(20,0)"))
    scored = cuts.select("id", F.struct(F.expr("a2 div both").alias("score"), "k", "l", "r").alias("cut")).groupBy("id").agg(F.min("cut").alias("cut"))
    longer = phrases.select(F.explode("inner").alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "id", "left").where(f"longer is null or cast(longer as decimal(38,0)) * 100 < cast(a as decimal(38,0)) * {percent}")
    kept = kept.join(scored, "id").select("id", "words", "a", "cut.score", "cut.l", "cut.r")

    kept = kept.join(words.select(F.col("id").alias("w"), "lang"), F.col("w") == F.col("words")[0]).drop("w")
    order = (F.desc("score"), F.desc("a"))
    # Only phrases that can be among the first are spelled out; those that tie at the end are still with them.
    # Each language is ranked in slices first, so that the last step's work doesn't grow with the number of tasks.
    for slices in (SLICES, 1):
        window = Window.partitionBy("lang", F.pmod("id", F.lit(slices))).orderBy(*order)
        kept = kept.withColumn("place", F.rank().over(window)).where(F.col("place") <= top).drop("place")
    first = stored(kept)
    asked = first.select("id", F.posexplode("words").alias("at", "w"))
    needed = share(_bitmap(asked.select(F.col("w").alias("id"))))
    spelled = docs.mapInArrow(lambda batches: _spelled(batches, needed.value), "w long, word string").groupBy("w").agg(F.min("word").alias("word"))
    spelled = asked.join(spelled, "w").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("all"))
    spelled = spelled.select("id", F.array_join(F.transform("all", lambda x: x["word"]), " ").alias("phrase"))
    ranked = first.join(spelled, "id").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _bitmap(found: DataFrame) -> np.ndarray:
    """A bit for each possible first BITS bits of an id, set for the ids found. At most 2**(BITS - 6) numbers reach the driver."""
    place = F.shiftrightunsigned("id", 64 - BITS)
    rows = found.groupBy((F.shiftright(place, 6)).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _among(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids >> np.uint64(59 - len(bitmap).bit_length())
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def joined_id(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id of a phrase from the id of its start and that of its last word."""
    return text_bytes.mixed(left * _TURN + right)


class _Words:
    """The words of a slice of texts: ids that differ between languages, whether the next word is in the same piece, and where they are."""

    def __init__(self, batch: pa.RecordBatch, data: np.ndarray, ends: np.ndarray):
        self.starts, self.stops, before = text_bytes.word_bounds(data, ends, _BETWEEN)
        encoded = batch.column("lang").dictionary_encode()
        self.langs, self.data = encoded.dictionary.to_pylist(), data
        text = np.repeat(np.arange(len(ends) - 1), np.diff(before))
        self.lang = encoded.indices.to_numpy()[text]
        salts = np.array([int.from_bytes(x.encode(), "little") % (2**64 - 59) for x in self.langs], np.uint64)
        self.ids = joined_id(text_bytes.mixed(salts)[self.lang], text_bytes.word_hashes(data, self.starts, self.stops))
        pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
        self.joined = np.zeros(len(text), bool)
        self.joined[:-1] = (pieces[self.starts[1:]] == pieces[self.stops[:-1]]) & (text[1:] == text[:-1])

    def spelled(self, at: int) -> str:
        return self.data[self.starts[at] : self.stops[at]].tobytes().translate(_LOWER).decode()


def _counted(batches: Iterator[pa.RecordBatch], ids_of: Callable[[_Words], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different ids of each stretch of texts, with their counts."""
    held: list[np.ndarray] = []
    for batch, data, ends in text_bytes.slices(batches, "text"):
        held.append(ids_of(_Words(batch, data, ends)))
        if sum(map(len, held)) > WORDS:
            yield np.unique(np.concatenate(held), return_counts=True)
            held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and without id how many words each language has."""
    totals: Counter[str] = Counter()
    held: dict[str, list[np.ndarray]] = {}
    names = ["lang", "id", "n"]

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, ids in held.items():
            found, counts = np.unique(np.concatenate(ids), return_counts=True)
            totals[lang] += int(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32))), pa.array(found.view(np.int64)), pa.array(counts)], names)
        held.clear()

    for batch, data, ends in text_bytes.slices(batches, "text"):
        words = _Words(batch, data, ends)
        order = np.argsort(words.lang, kind="stable")
        bounds = np.searchsorted(words.lang[order], np.arange(len(words.langs) + 1))
        for k, lang in enumerate(words.langs):
            held.setdefault(lang, []).append(words.ids[order[bounds[k] : bounds[k + 1]]])
        if sum(len(x) for ids in held.values() for x in ids) > WORDS:
            yield from rows()
    yield from rows()
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.nulls(len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], names)


def _pair_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """How often each two frequent words follow each other. Pairs are known by the first 32 bits of their ids, and dealt into ``parts`` by the first of those."""

    def ids(words: _Words) -> np.ndarray:
        often = _among(frequent, words.ids)
        both = np.flatnonzero(words.joined[:-1] & often[:-1] & often[1:])
        return (joined_id(words.ids[both], words.ids[both + 1]) >> np.uint64(32)).astype(np.uint32)

    for found, counts in _counted(batches, ids):
        bounds = np.searchsorted(found, np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 32) // parts)).astype(np.int32)
        lists = (pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in (found.view(np.int32), counts.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *lists], ["part", "places", "counts"])


def _frequent_pairs(group: pa.Table, least: int) -> pa.Table:
    places, counts = (group.column(c).combine_chunks().flatten().to_numpy() for c in ("places", "counts"))
    order = np.argsort(places)
    places = places[order]
    at = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])
    total = np.add.reduceat(counts[order].astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
    often = total >= least
    return pa.table({"id": places[at[often]].astype(np.int64) << 32, "n": total[often]})


def _spelled(batches: Iterator[pa.RecordBatch], needed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words needed, each once for a slice of texts."""
    for batch, data, ends in text_bytes.slices(batches, "text"):
        words = _Words(batch, data, ends)
        hits = np.flatnonzero(_among(needed, words.ids))
        found, at = np.unique(words.ids[hits], return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([words.spelled(i) for i in hits[at]], pa.string())], ["w", "word"])


def _suffixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, joint: np.ndarray, hot: list[np.ndarray], longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each word with those after it, up to the longest phrase or the first rare pair; equal ones of a stretch are one row.

    ``part`` is the group, ``shown`` the number of words that decided on it.
    """
    held: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        found = np.concatenate(held, axis=1)
        held.clear()
        order = np.lexsort(found[::-1])
        found = found[:, order]
        new = np.concatenate([[True], (found[:, 1:] != found[:, :-1]).any(0)]) if len(order) else np.zeros(0, bool)
        at = np.flatnonzero(new)
        found, counts = found[:, at], np.diff(np.append(at, len(order)))
        start, shown = found[0], np.ones(len(at), np.int32)
        crowded = np.isin(start.view(np.int64), hot[0])
        for k in range(1, min(3, longest)):
            # A phrase that ends here stays, but others with the same start are elsewhere.
            shown += crowded
            more = crowded & (found[k] != 0)
            start = np.where(more, joined_id(start, found[k]), start)
            crowded = more & np.isin((start >> np.uint64(32) << np.uint64(32)).view(np.int64), hot[1])
        part = text_bytes.mixed(start) % np.uint64(max(parts, 1))
        return pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(shown), *(pa.array(x.view(np.int64)) for x in found), pa.array(counts)], ["part", "shown", *(f"w{k}" for k in range(longest)), "n"])

    for batch, data, ends in text_bytes.slices(batches, "text"):
        words = _Words(batch, data, ends)
        often = _among(frequent, words.ids)
        pair = np.zeros(len(often) + longest, bool)
        both = np.flatnonzero(words.joined[:-1] & often[:-1] & often[1:])
        pair[both[_among(joint, joined_id(words.ids[both], words.ids[both + 1]))]] = True
        at = np.flatnonzero(pair)
        found = np.zeros((longest, len(at)), np.uint64)
        found[0] = words.ids[at]
        on = np.ones(len(at), bool)
        for k in range(1, longest):
            on &= pair[at + k - 1]
            found[k, on] = words.ids[at[on] + k]
        held.append(found)
        if sum(x.shape[1] for x in held) > WORDS:
            yield rows()
    if held:
        yield rows()


def _subtree(group: pa.Table, longest: int, least: int) -> pa.Table:
    """The frequent phrases of a group's suffixes, with the ids of what they can be cut into and of the phrases within them.

    A phrase shorter than the start that decided on the group has leaves in other groups too, so its count is given however small.
    """
    words = np.stack([group.column(f"w{k}").to_numpy().view(np.uint64) for k in range(longest)])
    order = np.lexsort(words[::-1])
    words, counts, shown = words[:, order], group.column("n").to_numpy()[order], group.column("shown").to_numpy()[order]
    tables = []
    new = np.zeros(len(order), bool)
    new[:1] = True
    new[1:] = words[0, 1:] != words[0, :-1]
    for length in range(2, longest + 1):
        new[1:] |= words[length - 1, 1:] != words[length - 1, :-1]
        at = np.flatnonzero(new)
        total, split = np.add.reduceat(counts, at), np.maximum.reduceat(shown, at) > length
        keep = (words[length - 1, at] != 0) & ((total >= least) | split)
        tables.append(_phrases(words[:length, at[keep]], total[keep]))
    return pa.concat_tables(tables)


def _phrases(words: np.ndarray, counts: np.ndarray) -> pa.Table:
    length, number = words.shape
    ids = {}
    for start in range(length):
        ids[start, start + 1] = words[start]
        for stop in range(start + 2, length + 1):
            ids[start, stop] = joined_id(ids[start, stop - 1], words[stop - 1])

    def lists(parts: list[tuple[int, int]]) -> pa.Array:
        flat = np.stack([ids[x] for x in parts], axis=1).ravel() if parts else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(np.arange(number + 1, dtype=np.int32) * len(parts)), pa.array(flat.view(np.int64)))

    inner = [(i, j) for i, j in ids if 2 <= j - i < length]
    columns = [
        pa.array(ids[0, length].view(np.int64)),
        pa.array(np.full(number, length, np.int32)),
        lists([(k, k + 1) for k in range(length)]),
        lists([(0, k) for k in range(1, length)]),
        lists([(k, length) for k in range(1, length)]),
        lists(inner),
        pa.array(counts),
    ]
    return pa.Table.from_arrays(columns, ["id", "length", "words", "firsts", "rests", "inner", "a"])
