"""Secrets in texts: known forms, and strings too random to be language.

Known forms are assignments to names such as ``password``, access keys and long hex
strings.  Everything else is judged by Shannon entropy: a window slides over each candidate
string, once per character class, and counts are updated for the one character that enters and
the one that leaves.  Windows above the class's threshold join to one span, unless the
allow-list knows the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Known forms: a pattern, and what must hold of a match.  Matches don't overlap within a kind,
# and one that fails still uses up its text.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARS = 12


class CharClass(NamedTuple):
    """Runs of ``chars`` are candidates; a window of ``window`` characters is random from ``bits`` on."""

    kind: str
    chars: str
    window: int
    bits: float


CLASSES = (CharClass("random_hex", "0-9A-Fa-f", 24, 2.9),
           CharClass("random_upper", "0-9A-Z", 20, 3.5),
           CharClass("random_text", "0-9A-Za-z+/_-", 24, 3.9))
KINDS = ("assign", "access", "hex", *(c.kind for c in CLASSES))

# Strings that look random but aren't secrets; each must match the whole candidate.
ALLOWED = (
    r"[-_/+0-9]+",  # numbers, dates, card and phone numbers
    r"[-_/+]*(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+)[-_/+]*+)+",  # words, paths and identifiers
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r".*EXAMPLE.*",  # keys of manuals
)

# n * log2(n) in millionths: whole numbers add up the same in any order.
_UNIT = 1_000_000


def random_spans(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Where windows of ``text`` have an entropy of at least ``bits`` per character."""
    weight = [0, *(round(n * math.log2(n) * _UNIT) for n in range(1, window + 2))]
    # entropy = log2(window) - sum(n * log2(n)) / window
    most = (math.log2(window) - bits) * window * _UNIT
    counts: dict[str, int] = {}
    total, spans = 0, []
    for end, char in enumerate(text, 1):
        n = counts[char] = counts.get(char, 0) + 1
        total += weight[n] - weight[n - 1]
        if end > window:
            n = counts[text[end - window - 1]]
            counts[text[end - window - 1]] = n - 1
            total += weight[n - 1] - weight[n]
        if end >= window and total <= most:
            if spans and end - window <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((end - window, end))
    return spans


class Scanner:
    """Finds secrets in one text after another."""

    def __init__(self, classes: Sequence[CharClass] = CLASSES, allowed: Sequence[str] = ALLOWED) -> None:
        self.classes = [(c, re.compile(f"[{c.chars}]{{{c.window},}}")) for c in classes]
        self.allowed = re.compile("|".join(allowed) or r"(?!)")
        self.order = {k: i for i, k in enumerate(("assign", "access", "hex", *(c.kind for c in classes)))}

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, stop)`` in code points, by start, then by kind as listed."""
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        for c, candidates in self.classes:
            for m in candidates.finditer(text):
                if not self.allowed.fullmatch(m[0]):
                    found += [(c.kind, m.start() + a, m.start() + b) for a, b in random_spans(m[0], c.window, c.bits)]
        return sorted(found, key=lambda s: (s[1], self.order[s[0]]))


def find_secrets(docs: DataFrame, classes: Sequence[CharClass] = CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs`` (``doc_id, text``); other columns are ignored.

    A span has a ``kind`` (``assign``, ``access``, ``hex`` or a class's), ``start`` and ``stop`` in
    code points.  Null texts are empty.  ``allowed`` are patterns of whole candidate strings
    that the entropy test passes over; known forms are reported all the same.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(classes, allowed)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "stop"), s)) for s in scanner(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))],
                                             ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,stop:int>>")
