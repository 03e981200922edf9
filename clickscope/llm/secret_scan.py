"""Secret scanning in three steps: keywords, anchored patterns, checksums.

An Aho-Corasick automaton finds the keywords of all kinds in one pass over a
text.  A kind's regular expression is tried only where its keyword stands.
Tokens that carry a checksum count only if it is right.

=========  ====================================================================
kind       what it finds
=========  ====================================================================
assign     a value of 6 or more characters given to ``password``, ``token``, ...
access     access key ids: ``AKIA`` and 16 or more capitals or digits
hex        runs of 24 or more lower-case hexadecimal digits; they have no
           keyword, so their pattern is searched for directly
github     ``ghp_``, ``gho_``, ``ghu_``, ``ghs_``, ``ghr_`` tokens, with CRC-32
npm        ``npm_`` tokens, with CRC-32
=========  ====================================================================

Matches of one kind never overlap: the leftmost wins, and a match that fails
its kind's length or checksum still takes its characters.  A null text is empty.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["assign", "access", "hex", "github", "npm"]
#: Kinds that rest on patterns alone.
BASE_KINDS = KINDS[:3]

_KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
}
_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
_HEX = re.compile(r"[0-9a-f]{24,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six base-62 digits that end a token whose other characters are ``body``."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits


_ACCEPTS = {
    "assign": lambda m: len(m[1]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "github": lambda m: token_checksum(m[1][:-6]) == m[1][-6:],
    "npm": lambda m: token_checksum(m[1][:-6]) == m[1][-6:],
}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (kind, len(word) - 1))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each secret, by start and then by kind."""
    found = [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    taken = dict.fromkeys(_PATTERNS, 0)
    # U+0130 is the one character whose lower case is longer than itself.
    for end, (kind, back) in _automaton().iter(text.replace("\u0130", "i").lower()):
        start = end - back
        if start >= taken[kind] and (match := _PATTERNS[kind].match(text, start)):
            taken[kind] = match.end()
            if _ACCEPTS[kind](match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(
    T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
)
def secret_spans(texts: pa.Array) -> pa.Array:
    """The secrets of each text: ``kind``, ``start`` and ``end`` in code points."""
    names = ("kind", "start", "end")
    return pa.array(
        [[dict(zip(names, span)) for span in find_secrets(text.as_py() or "")] for text in texts],
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
    )
