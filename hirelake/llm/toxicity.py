"""Toxicity of texts by a small recurrent network over words and their characters.

A word enters as the sum of two learned inputs: one for the word itself, one for
each stretch of four bytes in it, so that unseen forms of a word are recognised.
Gated recurrent units read each window of a text in both directions, attention
weighs what they found at each word, and the most toxic of all overlapping windows
decides. The network is trained here, in numpy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import text_bytes
from hirelake.llm.tables import lowest

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 32, 16
#: Numbers that stand for a word, and units in each direction.
INPUTS, UNITS = 12, 8
#: Sampled texts that a word or a stretch of characters must occur in to be learned.
TEXTS = 4

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_BETWEEN = (_BYTE < 128) & ~np.isin(_LOWER, [*b"abcdefghijklmnopqrstuvwxyz0123456789"])


@dataclass(frozen=True, eq=False)
class Network:
    """known: the sorted ids of learned words and stretches; inputs: their numbers, with a row of zeros for all others; slope, offset: from a text's highest output to its score."""

    known: np.ndarray
    inputs: np.ndarray
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0


@dataclass(frozen=True, eq=False)
class Windows:
    """Windows of texts: each holds places in a list of different words, the last one standing for none. A word's parts are ids from ``begin`` on."""

    places: np.ndarray
    text: np.ndarray
    parts: np.ndarray
    begin: np.ndarray


def windows(data: np.ndarray, ends: np.ndarray) -> Windows:
    """All overlapping windows of the texts. A text without words has none."""
    starts, stops, before = text_bytes.word_bounds(data, ends, _BETWEEN)
    ids = text_bytes.word_hashes(data, starts, stops)
    words, first, place = np.unique(ids, return_index=True, return_inverse=True)
    starts, sizes = starts[first], (stops - starts)[first]
    # Each word's bytes, after one zero and before three, so that its start and end are stretches of their own.
    at = np.cumsum(sizes + 4) - sizes - 3
    spelled = np.zeros(int((sizes + 4).sum()) + 4, np.uint8)
    inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelled[np.repeat(at, sizes) + inside] = _LOWER[data[np.repeat(starts, sizes) + inside]]
    four = sum(spelled[k : len(spelled) - 3 + k].astype(np.uint64) << np.uint64(8 * k) for k in range(4))
    begin = np.concatenate([[0], np.cumsum(sizes + 1)])
    parts = np.empty(begin[-1], np.uint64)
    parts[begin[:-1]] = words | np.uint64(1 << 63)
    own = np.ones(len(parts), bool)
    own[begin[:-1]] = False
    parts[own] = four[np.repeat(at - 1, sizes) + inside]
    counts = np.diff(before)
    number = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    start = before[:-1][text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
    places = start[:, None] + np.arange(WINDOW)
    there = places < before[1:][text][:, None]
    return Windows(np.where(there, np.append(place, 0)[np.minimum(places, len(place))], len(words)), text, parts, begin)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 2000, chars: int = 20_000, epochs: int = 12) -> Network:
    """A network taught by at most ``rows`` texts of each label (1 or 0), and at most ``chars`` characters of each, from one place.

    Rows without id, label or text teach nothing, and copies of a text count once.
    Without texts of both labels, every text gets a score of 0.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = lowest(chosen.distinct().withColumn("draw", F.xxhash64("id")), "toxic", rows).select("id", "toxic")
    place = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - chars + 1)).cast("int") + 1
    piece = F.substring(F.col(text), place, F.lit(chars)).alias("piece")
    pieces = docs.select(F.col(id_column).alias("id"), piece).where("piece is not null")
    sample = pieces.join(F.broadcast(chosen), "id").select("piece", "toxic").distinct().orderBy("piece", "toxic").toArrow()
    data, ends = text_bytes.joined(sample.column("piece").combine_chunks())
    toxic = sample.column("toxic").to_numpy()
    return fitted(windows(data, ends), toxic, epochs)


def scored(network: Network, spark: SparkSession, text: str | Column) -> Column:
    """A score from 0 to 1 for each text: that of its most toxic window. Null texts and those without words get the score of a harmless one."""
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for _, data, ends in text_bytes.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            found = windows(data, ends)
            scores.append(_scores(shared.value, _highest(_outputs(shared.value, found), found.text, len(ends) - 1)))
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score.asNondeterministic()(text)  # so that Spark runs it once, however often the score is used


def _scores(network: Network, highest: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(network.slope * np.maximum(highest, -20) + network.offset, -50, 50)))


def _highest(outputs: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    highest = np.full(texts, -np.inf)
    np.maximum.at(highest, text, outputs)
    return highest


def _learned(known: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The place of each part among the known ones; their number for the others."""
    at = np.searchsorted(known, parts)
    return np.where(known[np.minimum(at, len(known) - 1)] == parts, at, len(known)) if len(known) else np.zeros(len(parts), np.int64)


def _outputs(network: Network, found: Windows) -> np.ndarray:
    if not len(found.places) or not network.weights:
        return np.full(len(found.places), -np.inf)
    words = np.add.reduceat(network.inputs[_learned(network.known, found.parts)], found.begin[:-1], axis=0)
    words = np.concatenate([words, np.zeros((1, INPUTS), np.float32)])
    return _read(network.weights, words, found.places)[0]


def _read(weights: dict[str, np.ndarray], words: np.ndarray, places: np.ndarray, keep: bool = False) -> tuple:
    """The network's output for each window and, to learn from them, all steps that led there."""
    count, none = len(places), len(words) - 1
    gates = np.stack([words @ w for w in weights["enter"]]) + weights["base"][:, None]
    state, seen, steps = np.zeros((2, count, UNITS), np.float32), np.empty((WINDOW, count, 2 * UNITS), np.float32), []
    for k in range(WINDOW):
        here = places[:, k], places[:, -1 - k]
        entered = np.stack([gates[0][here[0]], gates[1][here[1]]])
        before = state @ weights["turn"]
        open_ = 0.5 + 0.5 * np.tanh(0.5 * (entered[..., : 2 * UNITS] + before[..., : 2 * UNITS]))
        reset, stay = open_[..., :UNITS], open_[..., UNITS:]
        fresh = np.tanh(entered[..., 2 * UNITS :] + reset * before[..., 2 * UNITS :])
        there = np.stack([x != none for x in here])[..., None]
        after = (fresh + stay * (state - fresh)) * there
        if keep:
            steps.append((state, reset, stay, fresh, before[..., 2 * UNITS :], there))
        state = after
        seen[k, :, :UNITS], seen[-1 - k, :, UNITS:] = state
    look = np.where(places.T != none, seen @ weights["look"], -1e9)
    look = np.exp(look - look.max(0))
    look /= look.sum(0)
    pooled = np.einsum("kn,knu->nu", look, seen)
    return pooled @ weights["say"] + weights["bias"], seen, look, pooled, steps


def _gradients(weights: dict[str, np.ndarray], words: np.ndarray, places: np.ndarray, toxic: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """How the mean log loss changes with the weights and with the words' numbers."""
    output, seen, look, pooled, steps = _read(weights, words, places, keep=True)
    error = ((1 / (1 + np.exp(-output)) - toxic) / len(toxic)).astype(np.float32)
    out = {"say": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["say"]
    by_word = np.einsum("nu,knu->kn", to_pooled, seen)
    to_look = look * (by_word - (look * by_word).sum(0))
    out["look"] = np.einsum("kn,knu->u", to_look, seen)
    to_seen = look[..., None] * to_pooled + to_look[..., None] * weights["look"]
    for name in ("enter", "base", "turn"):
        out[name] = np.zeros_like(weights[name])
    to_words, to_state = np.zeros_like(words), np.zeros_like(steps[0][0])
    for k in reversed(range(WINDOW)):
        state, reset, stay, fresh, recalled, there = steps[k]
        to_state = (to_state + np.stack([to_seen[k, :, :UNITS], to_seen[-1 - k, :, UNITS:]])) * there
        to_fresh = to_state * (1 - stay) * (1 - fresh**2)
        to_open = np.concatenate([to_fresh * recalled * reset * (1 - reset), to_state * (state - fresh) * stay * (1 - stay)], axis=-1)
        entered = np.concatenate([to_open, to_fresh], axis=-1)
        before = np.concatenate([to_open, to_fresh * reset], axis=-1)
        out["turn"] += state.transpose(0, 2, 1) @ before
        out["base"] += entered.sum(1)
        for side, here in enumerate((places[:, k], places[:, -1 - k])):
            out["enter"][side] += words[here].T @ entered[side]
            np.add.at(to_words, here, entered[side] @ weights["enter"][side].T)
        to_state = to_state * stay + before @ weights["turn"].transpose(0, 2, 1)
    return out, to_words


def fitted(found: Windows, toxic: np.ndarray, epochs: int) -> Network:
    """Learns from one window of each text, the one that looks most toxic: at first by how much its parts tell the labels apart, then by the network itself."""
    blank = Network(np.zeros(0, np.uint64), np.zeros((1, INPUTS), np.float32), {})
    texts = len(toxic)
    if not len(found.places) or len(set(toxic.tolist())) < 2:
        return replace(blank, slope=0.0, offset=-50.0)
    parts, part = np.unique(found.parts, return_inverse=True)
    words = len(found.begin) - 1
    both = np.unique(np.stack([np.repeat(found.text, WINDOW), found.places.ravel()]), axis=1)
    both = both[:, both[1] < words]
    size = np.diff(found.begin)[both[1]]
    inner = np.repeat(found.begin[both[1]], size) + np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    pair = np.unique(part[inner].astype(np.int64) * texts + np.repeat(both[0], size))
    with_part = np.stack([np.bincount(pair[toxic[pair % texts] == k] // texts, minlength=len(parts)) for k in (0, 1)])
    odds = np.log((with_part[1] + 0.5) / (toxic.sum() + 1)) - np.log((with_part[0] + 0.5) / (texts - toxic.sum() + 1))
    learned = with_part.sum(0) >= TEXTS
    known, at = parts[learned], np.where(learned, np.cumsum(learned) - 1, learned.sum())[part]
    tells = np.append(np.maximum.reduceat(np.where(learned, odds, 0)[part], found.begin[:-1]), 0)
    value = np.maximum(tells - 1, 0)[found.places].sum(1)

    draw = np.random.default_rng(7)
    normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
    weights = {"enter": normal(2, INPUTS, 3 * UNITS), "turn": normal(2, UNITS, 3 * UNITS), "base": np.zeros((2, 3 * UNITS), np.float32)}
    weights |= {"look": normal(2 * UNITS), "say": normal(2 * UNITS), "bias": np.zeros(1, np.float32), "inputs": 0.1 * normal(len(known) + 1, INPUTS)}
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    held_back, step = np.arange(texts) % 5 == 0, 0
    network = blank
    for epoch in range(epochs):
        if epoch and epoch % 3 == 0:
            value = _outputs(network, found)
        order = np.lexsort((value, found.text))
        last = np.flatnonzero(np.append(found.text[order][1:] != found.text[order][:-1], True))
        chosen = order[last]
        chosen = draw.permutation(chosen[~held_back[found.text[chosen]]])
        for start in range(0, len(chosen), 128):
            some = chosen[start : start + 128]
            used, places = np.unique(np.append(found.places[some], words), return_inverse=True)
            used, places = used[:-1], places[:-1].reshape(len(some), WINDOW)
            size = np.diff(found.begin)[used]
            bags = np.cumsum(size) - size
            inner = at[np.repeat(found.begin[used] - bags, size) + np.arange(int(size.sum()))]
            numbers = np.concatenate([np.add.reduceat(weights["inputs"][inner], bags, axis=0), np.zeros((1, INPUTS), np.float32)])
            change, to_words = _gradients(weights, numbers, places, toxic[found.text[some]])
            change["inputs"] = np.zeros_like(weights["inputs"])
            np.add.at(change["inputs"], inner, np.repeat(to_words[:-1], size, axis=0))
            change["inputs"][-1] = 0
            step += 1
            for name, slope in change.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights[name] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            weights["inputs"][-1] = 0
        network = Network(known, weights["inputs"], {k: w for k, w in weights.items() if k != "inputs"})
    highest = _highest(_outputs(network, found), found.text, texts)
    slope, offset = _calibrated(highest[held_back & (highest > -np.inf)], toxic[held_back & (highest > -np.inf)])
    return replace(network, slope=slope, offset=offset)


def _calibrated(highest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the outputs of texts held back from training likelihoods; a slight pull to 1 and 0 keeps them finite."""
    x, at = np.stack([highest, np.ones(len(highest))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -50, 50)))
        slope = x @ (toxic - p) - (at - [1, 0])
        at = at + np.linalg.solve((x * (p * (1 - p))) @ x.T + np.eye(2), slope)
    return float(max(at[0], 0.1)), float(at[1])
