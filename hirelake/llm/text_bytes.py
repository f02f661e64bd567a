"""Words and word n-grams of whole Arrow text columns, by array operations on their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
A-Z count as a-z. Words and n-grams are known by 64-bit hashes, which are the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits well mixed; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
_CODE = mixed(_LOWER.astype(np.uint64) + np.uint64(1))
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the texts' ends in them (after a first 0). A null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    ends = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batches in pieces of at most ``most`` bytes of text, each with the column's ``joined`` texts."""
    for batch in batches:
        data, ends = joined(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start), data[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start]
            start = stop
        del batch, data
        pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, and the number of words before each text's end (after a first 0).

    ``between`` tells for each of the 256 bytes whether it separates words.
    """
    inside = np.concatenate([[False], ~between[data], [False]])
    edge = inside[1:] != inside[:-1]
    cuts = ends[(ends > 0) & (ends < len(data))]
    touching = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends one text and another begins the next
    starts = np.flatnonzero(edge & inside[1:])
    stops = np.flatnonzero(edge & inside[:-1])
    if len(touching):
        touching = np.unique(touching)
        starts, stops = np.sort(np.concatenate([starts, touching])), np.sort(np.concatenate([stops, touching]))
    return starts, stops, np.searchsorted(starts, ends, "left")


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base, and of its inverse."""
    both = np.full((2, count), [[_BASE], [_INVERSE]])
    both[:, 0] = 1
    np.multiply.accumulate(both, axis=1, out=both)
    return both[0], both[1]


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word: a polynomial in its bytes, from running sums over all of them."""
    power, back = (_powers if len(data) <= SLICE_BYTES else _powers.__wrapped__)(max(len(data), SLICE_BYTES) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[data] * power[: len(data)], dtype=np.uint64)])
    return mixed((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))


def shingles(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word ``size``-grams of each text, as (text's number, hash), in this order.

    A text of fewer words has one, its whole sequence; one without words has none.
    """
    starts, stops, before = word_bounds(data, ends)
    words = word_hashes(data, starts, stops)
    counts = np.diff(before)
    text = np.repeat(np.arange(len(counts)), counts)
    left = before[1:][text] - np.arange(len(words))  # words from here to the end of the text
    at = np.flatnonzero((left >= size) | (left == counts[text]))
    grams = np.minimum(left[at], size).astype(np.uint64)
    for k in range(size):
        more = left[at] > k
        grams[more] = mixed(grams[more] * _BASE + words[at[more] + k])
    order = np.lexsort((grams, text[at]))
    text, grams = text[at][order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return text[new], grams[new]
