"""URL rules as one bit-parallel automaton.

All rules are laid end to end in a row of bits, over as many 64-bit words as
they need. Each character of a URL moves all of them one place on at once
(Shift-And); a ``*`` keeps its place while characters pass. Many URLs go through
together, one array operation a character. General rules see URLs in their
canonical form, so that no other spelling of a URL gets past them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib.resources import files
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that UTF-8 never has: between host and path, and at the end.
_PATH, _END = b"\xff", b"\xfe"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``. Both may have ``*`` for any characters."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def rules_of(text: str) -> tuple[Rule, ...]:
    """Rules written one a line: verdict, host and, if any, path. ``#`` starts a comment line."""
    lines = (x.split() for x in text.splitlines() if x.strip() and not x.lstrip().startswith("#"))
    found = tuple(Rule(host, "".join(path), verdict) for verdict, host, *path in lines)
    if wrong := {r.verdict for r in found} - {"allow", "block"}:
        raise ValueError(f"a rule's verdict is allow or block, not {', '.join(sorted(wrong))}")
    return found


#: Sites and paths that training text leaves out.
UNWANTED = rules_of((files("hirelake.llm") / "site_rules.txt").read_text(encoding="utf-8"))


def parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null and without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def canonical(host: str, path: str) -> tuple[str, str]:
    """The host without user name, default port and closing dot; the path without ``.``, ``..`` and empty steps; both with percent codes decoded."""
    host = unquote(host.rpartition("@")[2]).encode().lower().decode()
    host = host.removesuffix(":80").removesuffix(":443").rstrip(".")
    path = unquote(path)
    if "//" in path or "/." in path:
        steps: list[str] = []
        for step in path.split("/"):
            if step == "..":
                steps[-1:] = []
            elif step not in ("", "."):
                steps.append(step)
        path = "/" + "/".join(steps) + ("/" if steps and path.endswith(("/", "/.", "/..")) else "")
    return host, path


class Automaton:
    """Tells for each URL which rules fit."""

    def __init__(self, rules: Sequence[Rule]):
        symbols: list[int | None] = []  # None: any character
        loops, starts, ends = [], [], []
        for rule in rules:
            starts.append(len(symbols))
            for c in b"." + rule.host.encode() + _PATH + rule.path.encode():
                if c == ord("*"):
                    loops.append(len(symbols) - 1)
                else:
                    symbols.append(c)
            ends.append(len(symbols) - 1)
        self.words = -(-len(symbols) // 64) or 1
        self.start, self.loop = self._bits(starts), self._bits(loops)
        self.ends = ends
        self.masks = np.stack([self._bits([i for i, s in enumerate(symbols) if s == c]) for c in range(256)])

    def _bits(self, places: list[int]) -> np.ndarray:
        words = np.zeros(self.words, np.uint64)
        for i in places:
            words[i // 64] |= np.uint64(1 << i % 64)
        return words

    def fits(self, urls: list[tuple[str, str]]) -> np.ndarray:
        """A row for each (host, path), a column for each rule."""
        lines = [b"." + host.encode() + _PATH + path.encode() + _END for host, path in urls]
        sizes = np.array([len(x) for x in lines], np.int64)
        order = np.argsort(-sizes, kind="stable")
        begin, data = (np.cumsum(sizes) - sizes)[order], np.frombuffer(b"".join(lines), np.uint8)
        state = np.zeros((len(lines), self.words), np.uint64)
        seen = np.zeros_like(state)
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # URLs longer than so many bytes
        for k, n in enumerate(running):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = ((moved | self.start) & self.masks[data[begin[:n] + k]]) | (now & self.loop)
            seen[:n] |= state[:n]
        out = np.empty_like(seen)
        out[order] = seen
        return np.stack([out[:, i // 64] >> np.uint64(i % 64) & np.uint64(1) for i in self.ends], 1).astype(bool) if self.ends else np.zeros((len(lines), 0), bool)


def judged(url: str | Column, rules: Sequence[Rule], others: Sequence[Rule] = UNWANTED) -> Column:
    """A struct for each URL: host, path, rule and verdict.

    ``rule`` names the longest of ``rules`` that fits host and path as they are
    given back, the first of equal ones, and gives the verdict. Without one, the
    longest of ``others`` that fits the canonical URL does, and a URL that none fits
    is allowed. A null URL has an empty host and path.
    """
    longest_first = lambda some: sorted(some, key=lambda r: -len(r.name))
    rules, others = longest_first(rules), longest_first(others)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named, general = Automaton(rules), Automaton(others)
        for urls in batches:
            found = [parts(x) for x in urls]
            by_name = _first(named.fits(found), rules)
            left = [k for k, rule in enumerate(by_name) if rule is None]
            verdicts = [r.verdict if r else "allow" for r in by_name]
            for k, rule in zip(left, _first(general.fits([canonical(*found[k]) for k in left]), others), strict=True):
                verdicts[k] = rule.verdict if rule else "allow"
            yield pd.DataFrame({
                "host": [h for h, _ in found], "path": [p for _, p in found],
                "rule": pd.Series([r.name if r else None for r in by_name], dtype=object), "verdict": verdicts})

    return judge(url)


def _first(fits: np.ndarray, rules: Sequence[Rule]) -> list[Rule | None]:
    """The first rule that fits, for each row."""
    if not rules:
        return [None] * len(fits)
    return [rules[k] if some else None for k, some in zip(fits.argmax(1), fits.any(1), strict=True)]
