"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score just below the positive.

A threshold join over whole-number vectors finds them. An inverted index lists,
dimension by dimension, the rows that have to be looked at there: a row is left
out of the last dimensions where its remaining norm can't reach any anchor's
threshold alone. Partial scores are added up along the lists, pairs whose
remaining norms can't lift them over the threshold are given up, and only the
others are completed. Thresholds begin close under the positives and are lowered
for those anchors whose windows aren't full yet.

Anchors are broadcast in blocks of bounded size. Each task joins a block with the
rows it reads, so no vector is ever shuffled; only the best pairs are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.vectors import gathered, matrices

#: Anchors served by one pass over the rows (25 MB of vectors with 64 numbers).
AT_ONCE = 50_000
#: Rows and anchors that a task compares at once.
ROWS, POINTS = 8192, 256
#: Dimensions that enter the index together.
STEP = 8
#: Share of the lowest positive's score at which thresholds begin, and by which they are lowered.
LOWER = 0.95


@dataclass(frozen=True, eq=False)
class Anchors:
    """Anchors with vectors of one length; ``tops`` holds the scores of their positives, without one NaN."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tops: np.ndarray


def hard_negatives(
    vectors: DataFrame,
    asked: str,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that the condition ``asked`` holds for.

    Each component x counts as floor(scale * x); a score is the inner product of two
    such vectors, exact while it stays under 2**53. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of them
    come the ``negatives`` highest rows of other labels with at least ``percent`` %
    of the positive's score and no more than all of it. Ties go to the smaller id.

    Rows without id or label take no part, nor do vectors that are null, empty, or
    hold a null or a non-finite number. Vectors only meet those of their own length.
    Ids are whole numbers; of an anchor whose id repeats, any one row counts.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.expr(asked).alias("asked"), F.xxhash64(label).alias("label"), F.col(vector).alias("v"), F.col(label).isNotNull().alias("labelled"))
    rows = rows.where("id is not null and labelled").drop("labelled")
    anchors, rows = rows.where("asked").drop("asked"), rows.drop("asked")
    blocks = max(1, -(-anchors.count() // AT_ONCE))
    parts = [_of_block(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k), rows, positives, negatives, percent, scale) for k in range(blocks)]
    found = reduce(DataFrame.unionByName, parts)
    kind = vectors.schema[id_column].dataType
    return found.select(*(F.col(c).cast(kind).alias(c) if c.endswith("_id") else c for c in found.columns))


def _of_block(anchors: DataFrame, rows: DataFrame, positives: int, negatives: int, percent: int, scale: int) -> DataFrame:
    spark = rows.sparkSession
    block = anchors.dropDuplicates(["id"]).toArrow()
    ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
    points = [Anchors(ids[at], labels[at], np.floor(scale * x), np.zeros((len(at), 0))) for at, x in matrices(block.column("v"))]
    shared = spark.sparkContext.broadcast(points)
    best = rows.mapInArrow(lambda batches: _positives(batches, shared.value, positives, scale), "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = best.withColumn("place", rank).where(F.col("place") <= positives)
    known = best.toArrow()
    anchor, place, score = (known.column(c).to_numpy() for c in ("anchor_id", "place", "positive_score"))
    with_tops = []
    for x in points:
        order = np.argsort(x.ids)
        at = np.searchsorted(x.ids[order], anchor)
        mine = np.flatnonzero(x.ids[order][np.minimum(at, len(order) - 1)] == anchor) if len(order) else np.zeros(0, np.int64)
        tops = np.full((len(order), positives), np.nan)
        tops[order[at[mine]], place[mine] - 1] = score[mine]
        with_tops.append(Anchors(x.ids, x.labels, x.vectors, np.where(tops < 0, np.nan, tops)))
    served = spark.sparkContext.broadcast(with_tops)
    pairs = rows.mapInArrow(lambda batches: _negatives(batches, served.value, negatives, percent, scale), "anchor_id long, negative_id long, negative_score long")
    best = spark.createDataFrame(known).drop("place")
    inside = f"{percent} * positive_score <= 100 * negative_score and negative_score <= positive_score"
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = pairs.join(best, "anchor_id").where(inside).withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _chunks(batches: Iterator[pa.RecordBatch], anchors: list[Anchors], scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Place of the anchors with vectors of the same length, ids, labels and vectors of some rows."""
    place = {x.vectors.shape[1]: k for k, x in enumerate(anchors)}
    for table in gathered(batches, ROWS):
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        for at, x in matrices(table.column("v")):
            if x.shape[1] in place:
                for k in range(0, len(at), 2 * ROWS):
                    part = at[k : k + 2 * ROWS]
                    yield place[x.shape[1]], ids[part], labels[part], np.floor(scale * x[k : k + 2 * ROWS])


def _positives(batches: Iterator[pa.RecordBatch], anchors: list[Anchors], count: int, scale: int) -> Iterator[pa.RecordBatch]:
    """The ``count`` best rows of each anchor's label among those of the task."""
    held = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) for _ in anchors]
    limits = [np.full(len(x.ids), -np.inf) for x in anchors]
    for k, ids, labels, rows in _chunks(batches, anchors, scale):
        found = [held[k]]
        for label in np.intersect1d(labels, anchors[k].labels):
            points, mine = np.flatnonzero(anchors[k].labels == label), np.flatnonzero(labels == label)
            point, row, score = joined(anchors[k].vectors[points], rows[mine], limits[k][points])
            point, row = points[point], ids[mine[row]]
            other = anchors[k].ids[point] != row
            found.append((point[other], row[other], score[other]))
        point, row, score = map(np.concatenate, zip(*found, strict=True))
        best = _best(point, row, score, count)
        held[k] = point, row, score = point[best], row[best], score[best]
        full = np.bincount(point, minlength=len(limits[k])) >= count
        lowest = np.full(len(full), np.inf)
        np.minimum.at(lowest, point, score)
        limits[k] = np.where(full, lowest, -np.inf)
    yield from _written(anchors, held, ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], anchors: list[Anchors], count: int, percent: int, scale: int) -> Iterator[pa.RecordBatch]:
    """The pairs that are among the ``count`` best of any of an anchor's windows in the rows of the task."""
    held = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) for _ in anchors]
    levels = [LOWER * np.fmin.reduce(x.tops, axis=1, initial=np.inf) for x in anchors]
    for k, ids, labels, rows in _chunks(batches, anchors, scale):
        known, above = anchors[k], np.full(len(anchors[k].ids), np.inf)
        _, limits = _windows(known.tops, *held[k], count, percent)
        levels[k] = np.maximum(levels[k], limits)
        # Only anchors whose windows could take lower scores go on, and only with the scores not seen yet.
        points = np.flatnonzero(np.isfinite(limits))
        while len(points):
            point, row, score = joined(known.vectors[points], rows, levels[k][points])
            point = points[point]
            new = (labels[row] != known.labels[point]) & (score < above[point])
            point, row, score = (np.concatenate(x) for x in zip(held[k], (point[new], ids[row[new]], score[new]), strict=True))
            kept, limits = _windows(known.tops, point, row, score, count, percent)
            held[k] = point[kept], row[kept], score[kept]
            above[points] = levels[k][points]
            points = points[limits[points] < levels[k][points]]
            levels[k][points] = np.maximum(limits[points], LOWER * levels[k][points])
    yield from _written(anchors, held, ["anchor_id", "negative_id", "negative_score"])


def _windows(tops: np.ndarray, point: np.ndarray, row: np.ndarray, score: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are among the best of a window, and for each anchor the lowest score that could still enter one (infinite without windows)."""
    kept, limits = np.zeros(len(point), bool), np.full(len(tops), np.inf)
    for top in tops.T:
        inside = np.flatnonzero((score <= top[point]) & (100 * score >= percent * top[point]))
        best = inside[_best(point[inside], row[inside], score[inside], count)]
        kept[best] = True
        lowest = np.full(len(tops), np.inf)
        np.minimum.at(lowest, point[best], score[best])
        full = np.bincount(point[best], minlength=len(tops)) >= count
        limits = np.fmin(limits, np.where(full, lowest, np.ceil(percent * top / 100)))
    return kept, limits


def joined(points: np.ndarray, rows: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, row, score) of all pairs of whole-number vectors whose inner product reaches the point's limit."""
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
    cuts = np.arange(0, points.shape[1] + STEP, STEP)
    rest_rows = _rests(rows, cuts)
    for start in range(0, len(points) if len(rows) else 0, POINTS):
        some, limit = points[start : start + POINTS], limits[start : start + POINTS]
        rest = _rests(some, cuts)
        # From this cut on, a row's numbers can't reach any limit on their own; half a point allows for rounding.
        covered = rest_rows * rest.max(0) < limit.min() - 0.5
        covered[:, -1] = True
        lists = covered.argmax(1)
        order = np.argsort(-lists, kind="stable")
        lists, ordered = lists[order], rows[order]
        partial = np.zeros((len(some), len(rows)))
        for k in range(lists[0]):
            listed = np.searchsorted(-lists, -k)
            here = slice(cuts[k], cuts[k + 1])
            partial[:, :listed] += some[:, here] @ ordered[:listed, here].T
        for k in np.unique(lists):
            same = slice(*np.searchsorted(-lists, [-k, -k + 1]))
            open_pairs = partial[:, same] + np.outer(rest[:, k], rest_rows[order[same], k]) >= limit[:, None] - 0.5
            point, row = np.nonzero(open_pairs)
            row += same.start
            score = partial[point, row] + np.einsum("ij,ij->i", some[point, cuts[k] :], ordered[row, cuts[k] :])
            enough = score >= limit[point]
            found.append((point[enough] + start, order[row[enough]], score[enough]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _rests(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The norm of what each vector has left from each cut on."""
    sums = np.zeros((len(vectors), cuts[-1] + 1))
    sums[:, : vectors.shape[1]] = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(sums[:, cuts])


def _best(point: np.ndarray, row: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each point's ``count`` best pairs."""
    order = np.lexsort((row, -score, point))
    ordered = point[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _written(anchors: list[Anchors], held: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    for x, (point, row, score) in zip(anchors, held, strict=True):
        yield pa.RecordBatch.from_arrays([pa.array(x.ids[point]), pa.array(row.astype(np.int64)), pa.array(score.astype(np.int64))], names)
