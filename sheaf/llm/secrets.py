"""Finding secrets in texts that hold source code and configuration.

Two searches run over each whole text:

1. Fixed patterns: a sensitive name followed by a value, access key ids, long hex runs.
2. Assignments: the text is lexed into (name, literal) pairs as source and
   configuration files write them. Names assigned from other names get their literals,
   so ``a = "..."`` followed by ``db_password = a`` finds the literal of ``a``. A
   literal is scored by how sensitive its target names are and how random it looks.

Patterns run on UTF-8 bytes, where letter classes are ASCII only; spans are reported in
code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sheaf.llm.words import utf8
from sheaf.sources.tables import read_table

# The kinds of the fixed patterns, in the order that breaks ties between spans.
KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(
    rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]+")
SHORTEST = {"assign": 12, "access": 18, "hex": 16}

# Every hex digit becomes "x", all else a blank: a run of 16 is then a plain search.
HEX_MAP = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))

# A name, an assignment sign, then a quoted literal, another name, or a bare value. Between
# name and value may stand a type, or the name that is really assigned (``else: a = "..."``).
ASSIGNMENT = re.compile(
    rb"""(?P<name>[A-Za-z_][\w.-]{0,99})["']?\]?[ \t]*"""
    rb"""(?:[?!]?:[ \t]*(?P<type>&?(?:'\w+[ ])?[A-Za-z_\[][\w.-]{0,99}(?:\[[^\n="']{0,99}\]|<[^\n="']{0,99}>|\])?[?!]?"""
    rb"""(?:[ ]?\|[ ]?[\w.]{1,99}){0,9})(?:[ \t]+(?::=|=>|=(?!=)|:)|[:=](?=[ \t]*["']))|:=|=>|=|:)[ \t]*"""
    rb'''(?:"""(?P<triple>(?:[^"\\]|\\[\s\S]|"(?!""))*)"""|'''
    rb"""(?:"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<bare>[^\s"',;(){}\[\]]+)(?P<lookup>[\[(])?))"""
)
DEFINITION = re.compile(rb"""#[ \t]*define[ \t]+(?P<name>[A-Za-z_]\w{0,99})[ \t]+"(?P<double>(?:[^"\\\n]|\\.)*)\"""")
TYPES = {
    b"str", b"string", b"bytes", b"bytearray", b"char", b"text", b"int", b"float", b"number", b"bool", b"boolean",
    b"any", b"object", b"unknown",
}
CLASS_NAME = re.compile(rb"[A-Z]\w*[a-z]\w*\Z")
NAME = re.compile(rb"[A-Za-z_][\w.]*\Z")
# Names such as ``token_file`` and ``auth_url`` hold a place, if their value is one without credentials.
PLACE_NAMES = {b"file", b"path", b"dir", b"url", b"uri", b"endpoint"}
PLACE = re.compile(rb"(?:[a-z][a-z0-9+.-]*://[^@?]*|[.~]{0,2}/[\w./-]*)\Z")

# How sensitive a name's parts make it; parts are split at case changes and separators.
SENSITIVE = {
    b"password": 3, b"passwd": 3, b"passphrase": 3, b"pwd": 3, b"secret": 3, b"credential": 3, b"credentials": 3,
    b"token": 2, b"apikey": 3, b"auth": 2, b"bearer": 2, b"private": 1, b"access": 1, b"api": 1, b"key": 1,
}
STRONG = tuple(name for name, weight in SENSITIVE.items() if weight > 1) + (b"key",)
PARTS = re.compile(rb"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
SHORTEST_LITERAL = 8
LEAST_SCORE = 5.0

Span = tuple[int, int, str]


def base_spans(data: bytes) -> list[Span]:
    """Spans of the fixed patterns, in bytes. Matches that are too short are dropped."""
    spans: list[Span] = []
    lowered = data.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(data) if len(m[2]) >= SHORTEST["assign"]]
    if b"AKIA" in data:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(data) if len(m[0]) >= SHORTEST["access"]]
    if b"x" * SHORTEST["hex"] in data.translate(HEX_MAP):
        spans += [(*m.span(), "hex") for m in HEX.finditer(data) if len(m[0]) >= SHORTEST["hex"]]
    return spans


def sensitivity(name: bytes) -> int:
    """Summed weights of the sensitive parts of a name such as ``dbPassword`` or ``API_KEY``."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in set(PARTS.findall(name)))


def randomness(literal: bytes) -> float:
    """Bits per character of the literal's own characters; prose-like blanks count against it."""
    total = len(literal)
    bits = -sum(n / total * math.log2(n / total) for n in Counter(literal).values())
    return bits - 2.0 * (b" " in literal)


def targets(name: bytes, between: bytes | None) -> list[bytes]:
    """The names that a value is assigned to, from the first name and what follows its colon.

    A type leaves the value to the first name, another name takes it over. Both get it if
    the second may be either, as ``DbPassword``.
    """
    if between is None or between in TYPES or not NAME.match(between):
        return [name]
    return [name, between] if CLASS_NAME.match(between) else [between]


def assigned_literals(data: bytes) -> dict[tuple[int, int], set[bytes]]:
    """Byte span of every literal of the text, with all names that it reaches.

    A bare value that is itself an assigned name passes its literal on; a later
    assignment to a name replaces the earlier one. Calls and lookups, as ``os.environ[...]``,
    aren't literals.
    """
    held: dict[bytes, tuple[int, int]] = {}
    reached: dict[tuple[int, int], set[bytes]] = {}
    for m in ASSIGNMENT.finditer(data):
        if m["lookup"]:
            held.pop(m["name"], None)
            continue
        kind = m.lastgroup
        if kind == "bare" and NAME.match(m["bare"]) and m["bare"] in held:
            span = held[m["bare"]]
        else:
            span = m.span(kind)
        names = targets(m["name"], m["type"])
        held[names[0]] = span
        reached.setdefault(span, set()).update(names)
    for m in DEFINITION.finditer(data):
        reached.setdefault(m.span("double"), set()).add(m["name"])
    return reached


def is_place(name: bytes, literal: bytes) -> bool:
    """Whether the name says that it holds a file's or a service's place, and the literal is one."""
    parts = PARTS.findall(name)
    return bool(parts) and parts[-1].lower() in PLACE_NAMES and PLACE.match(literal) is not None


def named_spans(data: bytes, known: list[Span]) -> list[Span]:
    """Literals whose names and randomness mark them as secrets, unless a ``known`` span covers them whole."""
    lowered = data.lower()
    if not any(name in lowered for name in STRONG):
        return []
    found = []
    for (start, end), names in assigned_literals(data).items():
        if end - start < SHORTEST_LITERAL or any(s <= start and end <= e for s, e, _ in known):
            continue
        weight = max((sensitivity(name) for name in names if not is_place(name, data[start:end])), default=0)
        if weight > 1 and weight + randomness(data[start:end]) >= LEAST_SCORE:
            found.append((start, end, "named"))
    return found


def in_code_points(data: bytes, spans: list[Span]) -> list[Span]:
    """The spans, sorted by start and kind, with byte positions turned into code points."""
    if not data.isascii():
        at = {0: 0}
        last = 0
        for place in sorted({p for span in spans for p in span[:2]}):
            at[place] = at[last] + len(data[last:place].decode("utf-8", "replace"))
            last = place
        spans = [(at[start], at[end], kind) for start, end, kind in spans]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = utf8(text)
            base = base_spans(data)
            spans = in_code_points(data, base + named_spans(data, base))
            counts = Counter(kind for _, _, kind in spans)
            digest = hashlib.sha256(written([s for s in spans if s[2] != "named"]).encode()).hexdigest()
            rows.append((doc_id, *(counts[kind] for kind in KINDS), digest, written(spans)))
        out = pd.DataFrame(rows, columns=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
        yield out.assign(doc_id=out["doc_id"].astype("Int64"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, a count per kind, ``base_sha256`` (digest of the fixed patterns'
    spans) and ``spans`` (``kind:start:end``, comma-joined). Missing and empty texts have
    none. Rows are independent: no shuffle; repeated rows are scanned again.
    """
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(_scan_batches, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents; see :func:`find_secrets`."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
