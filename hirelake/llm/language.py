"""Language identification by cross-parsing: the language whose text explains a document in the fewest phrases.

For each language, a suffix automaton holds every substring of a bounded sample
of its labelled text. A document is cut, from left to right, into the longest
phrases that occur in the sample. Related text gives few long phrases. A phrase
costs the logarithm of the sample's size, so samples of unequal size compare.
The automata are used in groups of languages, so that any number of them fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm import text_bytes
from hirelake.llm.tables import lowest

#: Bytes of a document that are parsed in one go; a phrase also ends with its stretch.
STRETCH = 256
UNKNOWN = "und"
#: Languages whose automata are in memory as whole tables at once.
GROUP = 8

# Bytes as symbols: a-z (either case), one for everything else in ASCII, and the bytes of other letters.
_SYMBOL = np.arange(256)
_SYMBOL[65:91] += 32
_SYMBOL[:128][(_SYMBOL[:128] < 97) | (_SYMBOL[:128] > 122)] = 32


@dataclass(frozen=True)
class Model:
    """names: the languages; symbols: a number for each byte, 0 if no sample has it; steps: all automata as one table."""

    names: list[str]
    symbols: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray


@dataclass(frozen=True, eq=False)
class Packed:
    """A model in a tenth of the memory: of its steps, only those that lead somewhere."""

    model: Model
    size: int
    cells: np.ndarray
    to: np.ndarray


def packed(model: Model) -> Packed:
    cells = np.flatnonzero(model.steps >= 0)
    return Packed(replace(model, steps=model.steps[:0]), len(model.steps), cells.astype(np.uint32), model.steps[cells])


@lru_cache(maxsize=1)
def unpacked(group: Packed) -> Model:
    steps = np.full(group.size, -1, np.int32)
    steps[group.cells] = group.to
    return replace(group.model, steps=steps)


def train(rows: DataFrame, text: str = "text", language: str = "lang", pieces: int = 96, piece_chars: int = 340) -> list[Packed]:
    """Models of all labelled languages, from at most ``pieces`` pieces of text per language, each from another place of another text.

    As many pieces again give first models. A piece is left out if those
    find another language in it, so a few wrong labels do no harm. Rows without language or text teach nothing.
    Copies of a text count once.
    """
    rows = rows.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).where("language is not null and length(trim(text)) > 0")
    rows = rows.withColumn("draw", F.xxhash64("text"))
    ranked = lowest(rows.select("language", "draw").distinct(), "language", 2 * pieces)
    place = F.pmod(F.shiftright("draw", 8), F.greatest(F.lit(1), F.length("text") - piece_chars)).cast("int") + 1
    drawn = rows.join(F.broadcast(ranked), ["language", "draw"]).select("language", "rank", F.substring("text", place, F.lit(piece_chars)).alias("piece"))
    samples: dict[str, dict[str, None]] = {}
    for row in drawn.groupBy("language", "rank").agg(F.min("piece").alias("piece")).orderBy("language", "rank").collect():
        samples.setdefault(row["language"], {})[row["piece"]] = None
    found = {name: list(x) for name, x in samples.items()}
    tried = [(name, x) for name in sorted(found) for x in found[name][1::2]]
    data = [np.frombuffer(x.encode(), np.uint8) for _, x in tried]
    data, ends = np.concatenate([np.zeros(0, np.uint8), *data]), np.cumsum([0, *map(len, data)])
    least, own = np.full(len(tried), np.inf), np.full(len(tried), np.inf)
    for names in _groups(found):
        first = built({name: found[name][::2] for name in names})
        cost = parsed(first, data, ends) * first.phrase_bits
        least = np.minimum(least, cost.min(1))
        column = {name: k for k, name in enumerate(first.names)}
        mine = [i for i, (name, _) in enumerate(tried) if name in column]
        own[mine] = cost[mine, [column[tried[i][0]] for i in mine]]
    right: dict[str, list[str]] = {}
    for (name, x), fits in zip(tried, own == least, strict=True):
        if fits:
            right.setdefault(name, []).append(x)
    return [packed(built({name: right.get(name, found[name]) for name in names})) for names in _groups(found)]


def _groups(names: Iterable[str]) -> list[list[str]]:
    names = sorted(names)
    return [names[k : k + GROUP] for k in range(0, len(names), GROUP)]


def built(samples: dict[str, list[str]]) -> Model:
    data = {name: [_SYMBOL[np.frombuffer(x.encode(), np.uint8)] for x in pieces] for name, pieces in sorted(samples.items())}
    seen = np.unique(np.concatenate([np.zeros(0, np.int64), *(x for pieces in data.values() for x in pieces)]))
    symbols = np.zeros(256, np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    symbols = symbols[_SYMBOL]
    tables, roots, at = [], [], 0
    for pieces in data.values():
        table = _automaton([c for x in pieces for c in [*symbols[x].tolist(), len(seen) + 1]], len(seen) + 1)
        roots.append(at)
        tables.append(np.where(table > 0, table + at, -1).astype(np.int32))
        at += len(table)
    steps = np.concatenate(tables) if tables else np.zeros((0, 1), np.int32)
    return Model(list(data), symbols, steps.ravel(), np.array(roots, np.int64), np.log2([2 + sum(map(len, x)) for x in data.values()]))


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """The suffix automaton of the symbols: for each state and symbol under ``width`` the next state; 0, the root, stands for none."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new, p = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] > length[p] + 1:  # q also ends longer substrings, so the shorter ones get a state of their own
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q], shorter = len(steps) - 1, len(steps) - 1
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = shorter
                    p = link[p]
                q = shorter
            link[new] = q
        last = new
    table = np.zeros((len(steps), width + 1), np.int64)
    for state, to in enumerate(steps):
        table[state, list(to)] = list(to.values())
    return table[:, :width]


def parsed(model: Model, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of phrases of each text (a row) in each language (a column)."""
    sizes = np.diff(ends)
    stretches = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), stretches)
    begin = ends[:-1][text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    left = np.minimum(ends[1:][text] - begin, STRETCH)
    order = np.argsort(-left, kind="stable")
    text, begin, left = text[order], begin[order], left[order]
    codes, width = model.symbols[data], len(model.steps) and int(model.symbols.max()) + 1
    roots = model.roots[:, None] * width
    state = np.repeat(model.roots[:, None], len(text), 1)
    phrases = np.zeros((len(roots), len(text)), np.int32)
    running = np.searchsorted(-left, -np.arange(STRETCH), "left")  # stretches longer than so many bytes
    for k in range(STRETCH if len(text) else 0):
        n = running[k]
        if not n:
            break
        code = codes[begin[:n] + k]
        step = model.steps[state[:, :n] * width + code]
        ended = step < 0
        phrases[:, :n] += ended | (state[:, :n] == model.roots[:, None])
        step = np.where(ended, model.steps[roots + code], step)
        state[:, :n] = np.where(step < 0, model.roots[:, None], step)
    out = np.zeros((len(sizes), len(roots)))
    for k, row in enumerate(phrases):
        out[:, k] = np.bincount(text, row, minlength=len(sizes))
    return out


def identified(models: list[Packed], spark, text: str | Column) -> Column:
    """A struct for each text: ``lang``, ``score`` (0 to 1: how far the runner-up is behind) and ``bits`` (cost of a
    byte, without the last phrase of each stretch).

    ``und`` with score 0 for a null, a text without letters, and where no
    language was learned. On a tie the first name in order wins.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang:string,score:double,bits:double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores, bits = [], [], []
        known_names = [name for group in shared.value for name in group.model.names]
        phrase_bits = np.concatenate([np.zeros(0), *(group.model.phrase_bits for group in shared.value)])
        for batch, data, ends in text_bytes.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            plain = np.concatenate([[0], np.cumsum((_SYMBOL[data] > 96) & (data < 128))])
            letters = np.diff(plain[ends]) > 0
            for i in np.flatnonzero(~letters & (np.diff(ends) > 0)):
                letters[i] = any(c.isalpha() for c in data[ends[i] : ends[i + 1]].tobytes().decode())
            if not known_names:
                letters[:] = False
            sizes = np.maximum(np.diff(ends), 1)
            phrases = [parsed(unpacked(group), data, ends) for group in shared.value]
            cost = np.hstack([np.zeros((len(sizes), 0)), *phrases]) * phrase_bits / sizes[:, None]
            ranked = np.sort(cost, 1)
            best = ranked[:, 0] if known_names else np.zeros(len(letters))
            second = ranked[:, 1] if len(known_names) > 1 else 2 * best
            names += [known_names[i] if known else UNKNOWN for i, known in zip(cost.argmin(1) if known_names else letters, letters, strict=True)]
            scores.append(np.where(letters, 1 - best / np.maximum(second, 1e-9), 0))
            last = phrase_bits[cost.argmin(1)] * -(-sizes // STRETCH) / sizes if known_names else 0
            bits.append(np.where(letters, best - last, 0))
        flat = lambda x: np.concatenate([np.zeros(0), *x])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(flat(scores)), pa.array(flat(bits))], ["lang", "score", "bits"])

    return identify.asNondeterministic()(text)  # so that Spark runs it once, however often its fields are used
