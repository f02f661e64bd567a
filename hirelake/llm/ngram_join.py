"""Near-duplicate groups: an exact Jaccard join on word n-grams as a blocked sparse product.

Texts and n-grams form a sparse incidence matrix. Its product with its own
transpose holds the overlap of every two texts. Spark computes it in blocks of
n-grams (the shuffle partitions of a join on the n-gram) and adds the blocks'
counts up. Three facts keep it small, and none of them loses a link:

* Texts with the same set of n-grams are one node.
* Two sets of similarity ``p`` % share one of the first ``n - ceil(p n / 100) + 1``
  of their ``n`` members, in any fixed order. Only these enter the matrix, the
  most frequent n-grams of the corpus last in the order. The same reasoning
  bounds by its sizes where a pair's first common n-gram can be.
* Groups only need their connections, so a large group of near copies must not
  become all of its pairs. Every text is compared with one hub, the text that the
  others around it have most in common with. Texts around one hub then only meet
  on their *differences* from it: if two of them are similar, and not both to the
  hub, they differ from it in the same n-grams. Those come from a few edits each,
  so few texts share them. The overlap counts of the differences, added up, decide.

Only texts of different hubs meet on the n-grams themselves. Bitmaps of the sets
rule out most of these pairs; the others are decided on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm import text_bytes
from hirelake.llm.components import components
from hirelake.llm.tables import bounded, stored

#: Most n-grams that are put last in the order (8 MB of numbers). The order decides the work, not the result.
FREQUENT = 1_000_000
#: Similarity in % from which a text counts as one around a hub. It decides the work, not the result.
AROUND = 50


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for each row: the size of its set of word n-grams and the smallest id of its group.

    Rows are linked if their sets' intersection is at least ``percent`` % of
    their union; a group is what links connect. A text of fewer than ``words``
    words has one n-gram, its whole sequence. Null texts and those without words
    have none and stay alone. Repeated rows come back as often as given. A row
    without id is grouped like any other, but only gives its group an id (null)
    if no other row does.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    last = docs.sparkSession.sparkContext.broadcast(_frequent(docs, words))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times = last.value
        for batch, _, _ in text_bytes.slices(batches, "text"):
            text, grams, sizes = _sets(batch.column("text"), words)
            known, place = _among(grams, frequent)
            # How common a text's n-grams are on average: most so in the text that others were copied from.
            central = np.bincount(text[known], times[place[known]], minlength=len(sizes)) / np.maximum(sizes, 1)
            order = np.lexsort((grams, known, text))
            rank = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = sizes - -(-sizes * percent // 100) + (sizes > 0)
            kept = grams[order][rank < np.repeat(first, sizes)]
            rare = pa.ListArray.from_arrays(pa.array(_ends(first).astype(np.int32)), pa.array(kept.view(np.int64)))
            columns = {"id": batch.column("id"), "node": _nodes(grams, sizes), "n": pa.array(sizes), "central": pa.array(central), "rare": rare, "bits": _bitmaps(text, grams, sizes)}
            yield pa.RecordBatch.from_pydict(columns)

    incidence = stored(docs.mapInArrow(rows, f"id {kind}, node long, n long, central double, rare array<long>, bits binary"))
    one = lambda *names: incidence.where("n > 0").groupBy("node").agg(*(F.first(c).alias(c) for c in names))
    nodes = stored(incidence.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("central").alias("central")))
    entries = one("n", "rare").select("node", F.col("n").cast("int").alias("n"), F.posexplode("rare").alias("at", "gram"))
    lists = entries.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = stored(entries.join(lists.select("gram"), "gram"))

    def possible(pairs: DataFrame, least: int) -> DataFrame:
        """Of the pairs (a, b), those that by their sizes and bitmaps can be similar by ``least`` %."""
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("id").alias(f"id_{side}")), side)
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {least} * greatest(n_a, n_b)")
        bits = one("bits")
        for side in "ab":
            pairs = pairs.join(bits.select(F.col("node").alias(side), F.col("bits").alias(f"bits_{side}")), side)
        return pairs.mapInArrow(lambda batches: _possible(batches, least), f"a long, b long, id_a {kind}, id_b {kind}")

    hubs = shared.select("gram", "node").join(nodes.select("node", "central"), "node").groupBy("gram").agg(F.max(F.struct("central", "node"))["node"].alias("hub"))
    stars = shared.join(hubs, "gram").where("node != hub").groupBy("node", "hub").agg(F.count("*").alias("common"))
    stars = stars.groupBy("node").agg(F.max(F.struct("common", "hub")).alias("best"))
    around = _tops(stored(possible(stars.select(F.col("best.hub").alias("a"), F.col("node").alias("b")), AROUND)))
    compared = _compared(docs, around, words)
    near = compared.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")
    near = near.unionByName(_around_one_hub(compared, percent))

    joined = shared.join(around.select(F.col("b").alias("node"), F.col("a").alias("hub")), "node", "left").select("gram", "node", "n", "at", F.coalesce("hub", "node").alias("hub"))
    joined = joined.withColumn("before", F.lag("gram").over(Window.partitionBy("node").orderBy("at")))
    apart = joined.groupBy("gram").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low < high").select("gram")
    joined = stored(joined.join(apart, "gram"))
    left, right = (joined.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "at", "hub", "before"))) for side in "ab")
    # From a common n-gram on, both sets must still have as many members as the pair needs in common.
    # Two sets that also have the n-gram before in common have met there.
    bound = f"{100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b) and coalesce(before_a != before_b, true)"
    # Hubs meet first, each with the widest bounds of the texts around it, so that texts around the same one are never paired here.
    widest = joined.withColumn("before", F.coalesce("before", F.lit(0).cast("long"))).groupBy("gram", "hub").agg(
        F.max(F.col("n") - F.col("at")).alias("left"), F.min("n").alias("n"), F.expr("if(min(before) = max(before) and min(before) != 0, min(before), null)").alias("before"))
    widest = widest.select("gram", "hub", "n", (F.col("n") - F.col("left")).alias("at"), "before")
    both = [widest.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("hub", "n", "at", "before"))) for side in "ab"]
    meeting = both[0].join(both[1], "gram").where(f"hub_a < hub_b and {bound}").select("gram", "hub_a", "hub_b")
    product = meeting.join(left, ["gram", "hub_a"]).join(right, ["gram", "hub_b"]).where(bound)
    pairs = stored(possible(product.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), percent))
    near = near.unionByName(_compared(docs, pairs, words).where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b"))

    roots = components(near, "a", "b").join(nodes.select("node", "id"), "node")
    named = roots.join(roots.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    named = nodes.select("node", "id").join(named, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    out = incidence.select("id", "node", "n").join(named, "node", "left")
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Leaves out pairs whose bitmaps prove too many members of one set to be missing in the other."""
    for batch in batches:
        keep = []
        for n_a, n_b, *bits in zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b")), strict=True):
            a, b = (np.frombuffer(x, np.uint8) for x in bits)
            size = min(len(a), len(b))
            a, b = (np.bitwise_or.reduce(x.reshape(-1, size)) for x in (a, b))
            # A bit that is set on one side alone stands for at least one member that the other side lacks;
            # folding can only merge such bits.
            common = min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))
            keep.append((100 + percent) * common >= percent * (n_a + n_b))
        yield batch.select(["a", "b", "id_a", "id_b"]).filter(pa.array(keep, pa.bool_()))


def _tops(pairs: DataFrame) -> DataFrame:
    """The pairs (a: hub, b: text), with each hub that is around another one replaced by that."""
    while True:
        above = pairs.select(F.col("b").alias("a"), F.col("a").alias("top"), F.col("id_a").alias("top_id"))
        pairs = stored(pairs.join(above, "a", "left").select(F.coalesce("top", "a").alias("a"), "b", F.when(F.col("top").isNull(), F.col("id_a")).otherwise(F.col("top_id")).alias("id_a"), "id_b", F.col("top").isNotNull().alias("moved")))
        if pairs.where("moved").isEmpty():
            return pairs.drop("moved")


def _around_one_hub(compared: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) of texts around the same hub, but for those that are both similar to it.

    With D the difference of a text from the hub, A and B differ in |D(A)| + |D(B)| - 2 |D(A) and D(B)|
    n-grams. Similar sets differ in at most c = (1 - p) / (1 + p) of |A| + |B|. From this follows
    how many differences two texts must share, so it is enough if they meet on the rarest ones.
    """
    near, far = f"{100 + percent}", f"{100 - percent}"
    texts = compared.select(F.col("a").alias("hub"), F.col("b").alias("node"), F.col("n_b").alias("n"), "apart", F.size("apart").alias("d"), F.expr(f"100 * common >= {percent} * (n_a + n_b - common)").alias("linked"))
    texts = stored(texts.join(texts.where("not linked").select("hub").distinct(), "hub", "left_semi"))
    grams = texts.select("hub", "node", "n", "d", "linked", F.explode("apart").alias("gram"))
    # Of the texts with the same difference, the one closest to the hub is likely to be the others' source.
    known = grams.groupBy("hub", "gram").agg(F.count("*").alias("texts"), F.min(F.struct("d", "node"))["node"].alias("second"))
    grams = stored(grams.join(known, ["hub", "gram"]))
    seconds = grams.where("not linked and node != second").groupBy("node", "second").agg(F.count("*").alias("common")).groupBy("node").agg(F.max(F.struct("common", "second"))["second"].alias("second"))

    def similar(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "apart"))), side)
        differing = "size(apart_a) + size(apart_b) - 2 * size(array_intersect(apart_a, apart_b))"
        return stored(pairs.where(f"{near} * ({differing}) <= {far} * (n_a + n_b)").select("a", "b"))

    second = similar(seconds.select(F.col("second").alias("a"), F.col("node").alias("b")))
    roots = texts.select("node", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("node")).alias("root"))
    moved = second.join(roots.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), F.col("root").alias("second_root"))
    roots = roots.join(moved, "node", "left").select("node", F.coalesce("second_root", "root").alias("root"))

    half = f"d * {percent} div {near} + 1"  # more than |D| (1 - c) / 2
    least = F.expr(f"case when linked then {half} else greatest(1, least({half}, ceil(d - n * {far} / {percent}))) end")
    place = F.row_number().over(Window.partitionBy("hub", "node").orderBy("texts", "gram"))
    first = grams.withColumn("place", place).where((F.col("place") <= F.col("d") - least + 1) & (F.col("texts") > 1)).join(roots, "node")
    apart = first.groupBy("hub", "gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("hub", "gram")
    first = stored(first.join(apart, ["hub", "gram"]))
    left, right = (first.select("hub", "gram", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "d", "place", "root"))) for side in "ab")
    most = f"2 * {near} * (1 + least(d_a - place_a, d_b - place_b)) >= {near} * (d_a + d_b) - {far} * (n_a + n_b)"
    pairs = left.join(right, ["hub", "gram"]).where(f"node_a < node_b and root_a != root_b and {most}")
    return second.unionByName(similar(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()))


def _compared(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) with the sizes of both sets, the number of common n-grams, and those that only one of them has."""
    asked = stored(pairs.select(F.col("a").alias("node"), F.col("id_a").alias("asked")).unionByName(pairs.select(F.col("b").alias("node"), F.col("id_b").alias("asked"))).distinct())
    texts = docs.join(bounded(asked.select("asked").distinct()), F.col("id").eqNullSafe(F.col("asked")), "left_semi").select("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_bytes.slices(batches, "text"):
            _, grams, sizes = _sets(batch.column("text"), words)
            yield pa.RecordBatch.from_pydict({"node": _nodes(grams, sizes), "text": batch.column("text")})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_bytes.slices(batches, "text_a"):
            (text_a, grams_a, n_a), (text_b, grams_b, n_b) = (_sets(batch.column(c), words) for c in ("text_a", "text_b"))
            text, grams = np.concatenate([text_a, text_b]), np.concatenate([grams_a, grams_b])
            order = np.lexsort((grams, text))
            text, grams = text[order], grams[order]
            twice = np.append((grams[1:] == grams[:-1]) & (text[1:] == text[:-1]), False)
            alone = ~(twice | np.append(False, twice[:-1])) if len(grams) else np.zeros(0, bool)
            sizes = np.bincount(text[alone], minlength=batch.num_rows)
            apart = pa.ListArray.from_arrays(pa.array(_ends(sizes).astype(np.int32)), pa.array(grams[alone].view(np.int64)))
            common = np.bincount(text[twice[: len(text)]], minlength=batch.num_rows)
            yield pa.RecordBatch.from_pydict({"a": batch.column("a"), "b": batch.column("b"), "n_a": pa.array(n_a), "n_b": pa.array(n_b), "common": pa.array(common), "apart": apart})

    # Another text may have the same id, and a row may be repeated: one text of each node asked for goes on.
    texts = texts.mapInArrow(known, "node long, text string").join(bounded(asked.select("node").distinct()), "node", "left_semi")
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    for side in "ba":
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a long, b long, n_a long, n_b long, common long, apart array<long>"))


def _frequent(docs: DataFrame, words: int, at_once: int = 2_000_000, least: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that are common in some stretch of the corpus, the most frequent ones if there are over FREQUENT; sorted, with the number of their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            grams, texts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({"gram": pa.array(grams[texts >= least].view(np.int64)), "texts": pa.array(texts[texts >= least])})

        for batch, _, _ in text_bytes.slices(batches, "text"):
            held.append(_sets(batch.column("text"), words)[1])
            if sum(map(len, held)) > at_once:
                yield counted()
        if held:
            yield counted()

    found = docs.mapInArrow(rows, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    top = found.orderBy(F.desc("texts"), "gram").limit(FREQUENT).toArrow()
    grams, texts = top.column("gram").to_numpy().view(np.uint64), top.column("texts").to_numpy()
    order = np.argsort(grams)
    return grams[order], texts[order]


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' distinct n-grams as (number of the text, n-gram), and the size of each text's set."""
    text, grams = text_bytes.shingles(*text_bytes.joined(texts), words)
    return text, grams, np.bincount(text, minlength=len(texts))


def _among(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is one of the ordered ones, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[place] == values, place


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])


def _nodes(grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A number for each text's set of n-grams; null for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text_bytes.mixed(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    ends = _ends(sizes)
    return pa.array(text_bytes.mixed(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64), mask=sizes == 0)


def _bitmaps(text: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap of each text's set: four to eight bits for each member, a power of two in all."""
    width = np.left_shift(8, np.ceil(np.log2(np.maximum(sizes, 2) / 2)).astype(np.int64))
    ends = _ends(width)
    flags = np.zeros(ends[-1], bool)
    flags[ends[text] + (grams.view(np.int64) & (width[text] - 1))] = True
    # An n-gram's lowest bits are its place, so that halves of a bitmap can be laid over each other.
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(flags))])
