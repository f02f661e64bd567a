"""Packing documents into training sequences of several lengths, without padding.

A document's full windows of the longest length are sequences of their own. What
is left goes to the shortest tier that holds it and opens a window there; the
gap behind it is filled from shorter tiers, the last of these documents cut to
fit. What can't fill a window at the end of a partition is cut into powers of
two. Sequences of one length are dealt into steps of equal numbers of tokens.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm import text_bytes

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 1 << 17
# Only after letters that no normalisation takes apart: a mark split from its letter would make other tokens.
_MARKS, _STOP = re.compile("[\u0300-\u036f]"), re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])[.,](?=[ \n]|\Z)")
#: Tokens that wait for a window at most before they are packed, and distinct words that a worker remembers.
POOL_TOKENS, WORDS = 1 << 19, 500_000


class _Numbers(dict):
    """Numbers words from 0 on, in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordTokenizer:
    """Ids of whole texts. Where a tokenizer takes words one by one, each distinct word is tokenized once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.known = _Numbers()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(WORDS + 1, np.int64)
        ids = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        # What `_plain` and splitting at spaces rest on; another tokenizer gets whole texts.
        split = [i for x in ("some", "words", ",", "über", "", "all", ".", "end", ".") for i in ids(x)]
        self.by_word = ids("Some words, über  ALL.\nEnd.") == split and len(set(split)) > 6

    def _learn(self, words: list[str], number: int) -> None:
        """Keeps the ids of words that are numbered from ``number`` on."""
        for start in range(0, len(words), 5000):
            some, first = words[start : start + 5000], number + start
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ends = self.ends[first] + np.cumsum([len(x) for x in found])
            if first + len(some) >= len(self.ends):
                self.ends = np.concatenate([self.ends, np.zeros(WORDS, np.int64)])
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(int(ends[-1]), np.uint32)])
            self.ids[self.ends[first] : ends[-1]] = [i for x in found for i in x]
            self.ends[first + 1 : first + 1 + len(some)] = ends

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        split = [_plain(x).replace("\n", " ").split(" ") for x in texts]
        words = [w for x in split for w in x]
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.known), len(self.known) - before))
        self._learn(new[::-1], before)
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        if len(self.known) > WORDS:  # full: the words of these texts are not kept
            for word in new:
                del self.known[word]
        cuts = np.concatenate([[0], ends])[np.cumsum([len(x) for x in split])[:-1]] if texts else []
        return np.split(ids, cuts)


def _plain(text: str) -> str:
    """The text with the same tokens in fewer distinct words: a-z for A-Z, and a stop or comma that ends a word apart from it.

    Case stays where it matters: next to combining marks, and in a special token's name.
    """
    if "<|" in text or _MARKS.search(text):
        return text
    return _STOP.sub(r" \g<0>", text.encode().lower().decode())


class Packer:
    """Places documents' tokens in sequences; ``rows`` are the pieces placed so far."""

    def __init__(self, partition: int):
        self.first = partition << 33
        self.rows: list[tuple] = []
        self.waiting: list[tuple] = []  # (length, order of arrival, document, start), shortest first
        self.tokens = self.arrived = self.sequences = 0
        self.of_tier: Counter[int] = Counter()

    def add(self, document: tuple, size: int) -> None:
        longest = TIERS[-1]
        for start in range(0, size - longest + 1, longest):
            self._place([(longest, 0, document, start)])
        if rest := size % longest:
            self._wait(rest, document, size - rest)
        if self.tokens > POOL_TOKENS:
            self.pack()

    def _wait(self, length: int, document: tuple, start: int) -> None:
        self.arrived += 1
        insort(self.waiting, (length, self.arrived, document, start))
        self.tokens += length

    def _take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` tokens."""
        if at := bisect_right(self.waiting, most, key=lambda x: x[0]):
            piece = self.waiting.pop(at - 1)
            self.tokens -= piece[0]
            return piece

    def _place(self, pieces: list[tuple]) -> None:
        size = sum(x[0] for x in pieces)
        sequence, self.sequences = self.first + self.sequences, self.sequences + 1
        step, self.of_tier[size] = self.of_tier[size] * size // STEP_TOKENS, self.of_tier[size] + 1
        offset = 0
        for length, _, document, start in pieces:
            self.rows.append((document, start, length, sequence, offset, size, step))
            offset += length

    def pack(self) -> None:
        """Fills windows, the longest documents first, as long as there are shorter ones for the gaps."""
        while self.waiting:
            pieces = [self._take(TIERS[-1])]
            gap = next(t for t in TIERS if t >= pieces[0][0]) - pieces[0][0]
            if gap > self.tokens:
                self._wait(*pieces[0][::2], pieces[0][3])
                break
            self._fill(pieces, gap)

    def _fill(self, pieces: list[tuple], gap: int) -> None:
        while gap:
            if piece := self._take(gap):
                pieces.append(piece)
                gap -= piece[0]
            else:  # all are longer: the shortest is cut
                length, _, document, start = self._take(self.waiting[0][0])
                pieces.append((gap, 0, document, start))
                self._wait(length - gap, document, start + gap)
                gap = 0
        self._place(pieces)

    def finish(self) -> None:
        self.pack()
        while self.tokens:
            self._fill([], min(TIERS[-1], 1 << self.tokens.bit_length() - 1))


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2) -> DataFrame:
    """A row for each piece of a document in a sequence.

    (id, start, length, ids, doc_tokens, sequence_id, offset, sequence_tokens, step):
    ``length`` of the document's ``doc_tokens`` ids from ``start`` on stand at
    ``offset`` in the sequence; ``ids`` holds them as little-endian 32-bit numbers.
    Each document ends with ``end_id``; a null or empty text is that id alone. No
    sequence is padded: its length is one of TIERS or, at the end of a partition, a
    smaller power of two. ``step`` numbers groups of sequences of one length and
    partition, STEP_TOKENS tokens each. Repeated rows are packed as often as given.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step")
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, id_type = Packer(TaskContext.get().partitionId()), None

        def placed() -> pa.RecordBatch:
            out = [(d[0], start, length, d[1][start : start + length].tobytes(), len(d[1]), *rest) for d, start, length, *rest in packer.rows]
            packer.rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [id_type, *types], strict=True)], names)

        for batch, _, _ in text_bytes.slices(batches, "text"):
            id_type = batch.column("id").type
            texts = _tokenizer(tokenizer)([x or "" for x in batch.column("text").to_pylist()])
            for doc, ids in zip(batch.column("id").to_pylist(), texts, strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                packer.add((doc, ids), len(ids))
            if packer.rows:
                yield placed()
        packer.finish()
        if packer.rows:
            yield placed()

    return docs.mapInArrow(rows, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens int, step long").withColumnRenamed("id", id_column)


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task with the words it knows."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
