"""Secrets in source code, configuration and prose.

Three patterns find secrets by their look.  Beside them, assignments are read as pairs of a name
and a literal; a name that is assigned another name takes over its literal, and a literal counts as
a secret when a name that holds it is sensitive and its characters look chosen at random.  A type
may stand between name and literal.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PAIR = re.compile(
    r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["'\]]*+[ \t]*+"""
    r"""(?:\??:[ \t]*+[A-Za-z_&][\w.:<>\[\]?&]*+(?:[ \t]*+\|[ \t]*+\w++)*+[ \t]*+(?==[^=>])|(?=[:=]))"""
    r"""(?::=|=>|[:=])(?!=)[ \t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"'`,;(){}\[\]<>]++))""")

#: Parts of names, and how sure each makes that the value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0, "api": 0.4,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "key": 0.5, "private": 0.5, "access": 0.3,
}
LEAST_LENGTH = 8
LEAST_SCORE = 0.5
#: Bits for each character from which a literal looks entirely random.
RANDOM_BITS = 3.0
#: What a literal without digits, or with blanks, keeps of its score: enough only under a clearly sensitive name.
NO_DIGIT, BLANK = 0.6, 0.85


def name_score(name: str) -> float:
    """How sensitive a name is, from 0 to 1: the sum over its parts."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in parts))


def literal_score(literal: str, quoted: bool = True) -> float:
    """How random a literal looks, from 0 to 1.  Short ones and placeholders score 0; so do, without
    a digit, bare words and labels that name a secret ("Enter your password")."""
    if len(literal) < LEAST_LENGTH or re.search(r"\$\{|\{\{|^<.*>$|^https?:", literal):
        return 0.0
    counts = Counter(literal).values()
    score = min(1.0, -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts) / RANDOM_BITS)
    if not re.search(r"\d", literal):
        score *= NO_DIGIT if quoted and not name_score(literal) else 0.0
    return score * BLANK if re.search(r"\s", literal) else score


def assigned_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, name and score of the literals that sensitive names hold, constants propagated."""
    held: dict[str, tuple[int, int, bool]] = {}
    found: dict[tuple[int, int], tuple[str, float]] = {}
    for match in _PAIR.finditer(text):
        name, group = match[1], next(g for g in (2, 3, 4) if match[g] is not None)
        literal = (*match.span(group), group != 4)
        held[name] = start, end, quoted = held.get(match[4], literal) if group == 4 else literal
        score = name_score(name)
        if score >= LEAST_SCORE:
            score *= literal_score(text[start:end], quoted)
            if score >= LEAST_SCORE and score > found.get((start, end), ("", 0.0))[1]:
                found[start, end] = (name, score)
    return [(*span, name, score) for span, (name, score) in found.items()]


def find_secrets(text: str) -> list[dict]:
    """All spans of a text by start, then by kind; positions count characters, ends are exclusive.

    The span of an assignment holds its name as well as the value, that of a literal the value alone."""
    spans, assigned = [], []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        assigned = [m for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_LENGTH]
        spans += [("assign", *m.span(), None, 1.0) for m in assigned]
    if "AKIA" in text:
        spans += [("access", *m.span(), None, 1.0) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None, 1.0) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = {span[1:3] for span in spans} | {m.span(1) for m in assigned}
        spans += [("literal", *s) for s in assigned_secrets(text) if s[:2] not in known]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), span)) for span in spans]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text: the id and spans, an array of structs of kind, start, end,
    name (of the variable, for literals) and score.  A null or empty text has no spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            found = [find_secrets(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind:string,start:int,end:int,name:string,score:double>>").withColumnRenamed("id", id_col)
