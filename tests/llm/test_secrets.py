"""All credentials here are made up for the test."""

import base64
import json
import time

from hirelake.llm import secrets


def part(tag, *content):
    data = b"".join(content)
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2)
    return bytes([tag]) + size + data


RSA = part(0x30, part(2, b"\0"), *(part(2, bytes([k]) * 40) for k in range(1, 9)))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub": 1}', b"made-up signature"))


def kinds(text):
    return [(k, text[a:b]) for k, a, b in secrets.find(text)]


def test_patterns():
    assert kinds('é Password = "abc123" API_KEY:xyz') == [("assign", 'Password = "abc123')]
    assert kinds("secret=token:abcdefgh") == []  # the short first match takes the second keyword with it
    assert kinds("AKIA" + "A" * 16 + " AKIA123") == [("access", "AKIA" + "A" * 16)]
    assert kinds("x" + "0a" * 12 + "g" + "0a" * 11) == [("hex", "0a" * 12)]
    assert kinds("toKen=abcdefgh ſecret=abcdefgh") == []  # only ASCII letters count in either case
    assert secrets.find(None) == secrets.find("") == []


def test_encoded_keys_are_confirmed_by_their_structure():
    digits = base64.b64encode(RSA).decode()
    wrapped = "\n".join(digits[i : i + 64] for i in range(0, len(digits), 64))
    assert kinds(f"key {digits} end") == [("key", digits)]
    assert kinds(f"-----\n{wrapped}\n-----") == [("key", wrapped)]
    assert ("key", RSA.hex()) in kinds(RSA.hex())
    assert kinds(base64.b64encode(RSA[:8] + b"\x29" + RSA[9:]).decode()) == []  # one length is wrong
    assert kinds("M" + "I" * 200) == []
    assert kinds(f"({TOKEN})") == [("token", TOKEN)]
    assert kinds("eyJhbGciOiJub25lIn0.not.json") == []


def test_a_dsa_key_is_found():
    key = base64.b64encode(part(0x30, part(2, b"\0"), *(part(2, bytes([k]) * 60) for k in range(1, 6)))).decode()
    assert kinds(f"key {key} end") == [("key", key)]


def test_time_grows_with_the_text_alone():
    """Texts full of starts of keys and tokens that claim to be long."""
    starts = [base64.b64encode(b"\x30\x84\0\x10\0\0\2\1\0\2\x82\x40").decode(), base64.b64encode(b"\x30\x82\x30\0\2\1\0\2\x82\x20\0\0").decode(), "eyJ", "eyJ." , "b3BlbnNzaC1rZXktdjEA"]
    for start in starts:
        times = []
        for size in (60_000, 240_000):
            began = time.process_time()
            assert kinds(start * (size // len(start))) == []
            times.append(time.process_time() - began)
        assert times[1] < 10 * times[0] + 0.1, start


def test_every_key_of_a_list_is_found():
    """Ed25519 keys fill a line of 64 digits without padding."""
    keys = [base64.b64encode(part(0x30, part(2, b"\0"), part(0x30, part(6, b"\x2b\x65\x70")), part(4, part(4, bytes([k]) * 32)))).decode() for k in range(5)]
    assert kinds("\n".join(keys)) == [("key", x) for x in keys]
    assert kinds("MAMAMAMAMAMA" * 4 + "\n" + keys[0] + keys[1]) == [("key", keys[0]), ("key", keys[1])]


def test_lines_of_a_key_can_be_escaped_or_indented():
    digits = base64.b64encode(RSA).decode()
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4)
    ssh = base64.b64encode(ssh + b"".join(len(x).to_bytes(4) + x for x in (b"public" * 9, b"private" * 30))).decode()
    for kind, key in (("key", digits), ("ssh", ssh)):
        for between in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", " "):
            wrapped = between.join(key[i : i + 64] for i in range(0, len(key), 64))
            assert kinds(f"-----{between}{wrapped}{between}more{between}-----") == [(kind, wrapped)]
            assert secrets.redact(f"a {wrapped}{between}b") == f"a [secret]{between}b"
    assert kinds(digits.replace("/", "\\/")) == [("key", digits.replace("/", "\\/"))]


def test_columns(spark):
    rows = [("token=abcdef and token=ghijkl",), (None,), ("",), ("a " * 500_000 + "AKIA" + "B" * 20,)]
    docs = spark.createDataFrame(rows, "text string").coalesce(1)
    found = docs.select(secrets.spans("text").alias("s"), secrets.redacted("text").alias("r")).collect()
    assert [[tuple(x) for x in r["s"]] for r in found] == [[("assign", 0, 12), ("assign", 17, 29)], [], [], [("access", 1_000_000, 1_000_024)]]
    assert [r["r"] for r in found][:3] == ["[secret] and [secret]", None, ""]
