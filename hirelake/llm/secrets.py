"""Secrets in text: assignments and key ids by pattern, encoded keys and signed tokens by their inner structure.

A run of base64 or hexadecimal digits is only reported as a key if it decodes
to one: the nested lengths of its parts must add up to its own. A signed token
must have a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: The kinds found by pattern alone, then those confirmed by structure. Spans with one start are in this order.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("token", "key", "ssh")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN_PART, _TOKEN_REST = re.compile(r"[A-Za-z0-9_-]+"), re.compile(r"\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# DER starts with 0x30, which base64 writes as M and one of A to P.
_BASE64_KEY = re.compile(r"M[A-P](?=[A-Za-z0-9+/\\]{10})")
_HEX_KEY = re.compile(r"30(?=[0-9a-fA-F]{16})")
_SSH = re.compile(r"b3BlbnNzaC1rZXktdjEA")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
_HEX_DIGITS = re.compile(r"[0-9a-fA-F]+")
# What may stand between a key's digits: line breaks, also escaped ones, with indentation, and the escape of a slash.
_GAP = re.compile(r"(?:\s|\\+[rn])+|\\+(?=/)")


#: Bytes that a private key has at most. A text full of possible starts costs no more than this for each.
KEY_BYTES = 1 << 14


def find(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the whole text, by start. A null has none."""
    found = []
    if not text:
        return found
    lower = text.lower()
    if any(x in lower for x in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [("token", *span) for span in _tokens(text)]
    found += [("key", *span) for span in _spans_of(_BASE64_KEY, text, lambda at: _key_end(text, at, _BASE64, _decoded, 4, 3))]
    found += [("key", *span) for span in _spans_of(_HEX_KEY, text, lambda at: _key_end(text, at, _HEX_DIGITS, bytes.fromhex, 2, 1))]
    found += [("ssh", *span) for span in _spans_of(_SSH, text, lambda at: _ssh_end(text, at))]
    kinds = PATTERN_KINDS + CONFIRMED_KINDS
    return sorted(found, key=lambda x: (x[1], kinds.index(x[0]), x[2]))


def _decoded(digits: str) -> bytes:
    digits = re.sub(r"\s|=", "", digits).replace("-", "+").replace("_", "/")
    if len(digits) % 4 == 1:
        digits = digits[:-1]
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("eyJ")
    while at >= 0:
        # Other starts in the same part would end where it does, so the search goes on behind it.
        end = _TOKEN_PART.match(text, at).end()
        if rest := _TOKEN_REST.match(text, end):
            end = rest.end()
            if _is_token(text[at:end]):
                yield at, end
        at = text.find("eyJ", end)


def _is_token(text: str) -> bool:
    try:
        header, payload = (json.loads(_decoded(x)) for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def _parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) parts that fill ``data`` exactly; None if their lengths don't."""
    parts, at = [], 0
    while at < len(data):
        size, head = _length(data[at:at + 6])
        if not head or at + head + size > len(data):
            return None
        parts.append((data[at], data[at + head : at + head + size]))
        at += head + size
    return parts


def _length(start: bytes) -> tuple[int, int]:
    """The length of a part's content and of what stands before it; 0, 0 if it is none."""
    if len(start) < 2 or start[1] == 0x80 or start[1] > 0x84:
        return 0, 0
    more = start[1] & 0x7F if start[1] > 0x7F else 0
    if len(start) < 2 + more:
        return 0, 0
    return int.from_bytes(start[2 : 2 + more]) if more else start[1], 2 + more


def _spans_of(starts: re.Pattern, text: str, end_of: Callable[[int], int]) -> Iterator[tuple[int, int]]:
    """Start and end of each key. The search goes on right after a key, and at the next possible start where there is none."""
    after = 0
    for m in starts.finditer(text):
        if m.start() >= after and (end := end_of(m.start())):
            yield m.start(), end
            after = end


def _taken(text: str, at: int, count: int, digits: re.Pattern) -> tuple[str, int]:
    """The next ``count`` digits without the gaps between them, or as many as there are, and where they end."""
    runs, end = [], at
    while count and (run := digits.match(text, at, at + count)):
        runs.append(run[0])
        count, at = count - len(run[0]), run.end()
        end = at
        while gap := _GAP.match(text, at):
            at = gap.end()
    return "".join(runs), end


def _padded(text: str, end: int) -> int:
    return end + len(re.match("=*", text[end : end + 2])[0])


def _key_end(text: str, at: int, digits: re.Pattern, decode: Callable[[str], bytes], chars: int, per: int) -> int:
    """Where the private key that starts there ends; 0 if none does. ``chars`` digits stand for ``per`` bytes."""
    start, _ = _taken(text, at, 9 * chars // per, digits)
    if len(start) < 9 * chars // per:
        return 0
    start = decode(start)
    size, head = _length(start)
    if not head or size > KEY_BYTES or start[head : head + 3] not in (b"\2\1\0", b"\2\1\1"):  # the version
        return 0
    need = -(-(size + head) * chars // per)
    own, end = _taken(text, at, need, digits) if need <= len(text) - at else ("", at)
    if len(own) < need:
        return 0
    outer = _parts(decode(own)[: size + head])
    inner = _parts(outer[0][1]) if outer and outer[0][0] == 0x30 else None
    tags = [tag for tag, _ in inner or []]
    # Private keys: a version, then eight numbers (RSA) or five (DSA), or a named algorithm and the key, or the key itself.
    if not (tags in ([2] * 9, [2] * 6) or tags[1:3] == [0x30, 4] or tags[1:2] == [4]):
        return 0
    return _padded(text, end) if chars == 4 else end


def _ssh_end(text: str, start: int) -> int:
    """Where the OpenSSH key that starts there ends, or its digits do if it is cut off; 0 if none does.

    The format's name is followed by three names, the number of keys, each public key and all private ones.
    """
    first = at = len(b"openssh-key-v1\0")
    data = lambda size: _decoded(_taken(text, start, -(-size * 4 // 3), _BASE64)[0])
    number = lambda at: int.from_bytes(x[at : at + 4]) if at < KEY_BYTES and len(x := data(at + 4)) >= at + 4 else None
    for _ in range(3):
        if (size := number(at)) is None:
            return 0
        at += 4 + size
    if not 1 <= (keys := number(at) or 0) <= 16:
        return 0
    at += 4
    for _ in range(keys + 1):
        at += 4 + (number(at) or 0)
    cipher = data(first + 40)[first + 4 :]
    if re.match(rb"aes\d+-gcm|chacha20-poly1305", cipher):
        at += 16  # a checksum follows
    return _padded(text, _taken(text, start, -(-at * 4 // 3), _BASE64)[1])


@F.pandas_udf(SPANS)
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(x)] for x in batch])


@F.pandas_udf(StringType())
def _redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([redact(x) for x in batch], dtype=object)


def redact(text: str | None) -> str | None:
    """The text with ``[secret]`` in place of each stretch that secrets cover."""
    out, at = [], 0
    for _, start, end in find(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def spans(text: str | Column) -> Column:
    """An array of (kind, start, end) of the secrets in each whole text; empty for a null. Ends are exclusive, in code points."""
    return _spans(text)


def redacted(text: str | Column) -> Column:
    """Each text without its secrets; a null stays null."""
    return _redacted(text)
