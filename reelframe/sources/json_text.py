"""Strict JSON texts of any depth, read and written inside the tasks.

Python's own reader and writer are fast but give up some thousand levels deep.  Texts that
deep are rare, so they fall back on the plain loops here, which keep their own stack.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
MAX_DIGITS = 4_000

_BLANK = re.compile(r"[ \t\n\r]*")
_WORDS = {"true": True, "false": False, "null": None}
_SCALAR = re.compile(r"true|false|null|(-?(?:0|[1-9][0-9]*))(\.[0-9]+)?([eE][-+]?[0-9]+)?")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _integer(digits: str) -> int:
    """An integer; beyond ``MAX_DIGITS`` only its leading digits, as none fits a column anyway."""
    return int(digits[:MAX_DIGITS])


def read_deep(text: str, pairs: type = dict):
    """The value of a JSON text.  Objects become ``pairs`` of their key/value tuples."""
    def skip(at: int) -> int:
        return _BLANK.match(text, at).end()

    def key_at(at: int) -> tuple[str, int]:
        if text[at:at + 1] != '"':
            raise ValueError(f"a key is missing at {at}")
        key, at = scanstring(text, at + 1, True)
        if text[(at := skip(at)):at + 1] != ":":
            raise ValueError(f"a colon is missing at {at}")
        return key, skip(at + 1)

    at, opened = skip(0), []  # opened: the items so far of each open container, and its current key
    while True:
        char = text[at:at + 1]
        if char in ("{", "["):
            at = skip(at + 1)
            if text[at:at + 1] != ("}" if char == "{" else "]"):
                key = None
                if char == "{":
                    key, at = key_at(at)
                opened.append([[], key])
                continue
            value, at = (pairs([]) if char == "{" else []), at + 1
        elif char == '"':
            value, at = scanstring(text, at + 1, True)
        elif found := _SCALAR.match(text, at):
            whole, *rest = found.groups()
            value = _WORDS[found[0]] if whole is None else float(found[0]) if any(rest) else _integer(whole)
            at = found.end()
        else:
            raise ValueError(f"a value is missing at {at}")
        while opened:
            items, key = opened[-1]
            items.append(value if key is None else (key, value))
            at = skip(at)
            if text[at:at + 1] == ",":
                at = skip(at + 1)
                if key is not None:
                    opened[-1][1], at = key_at(at)
                break
            if text[at:at + 1] != ("]" if key is None else "}"):
                raise ValueError(f"a comma is missing at {at}")
            value, at = (items if key is None else pairs(items)), at + 1
            opened.pop()
        else:
            if skip(at) != len(text):
                raise ValueError(f"more text at {at}")
            return value


def parse_strict(line: str | None, pairs: type | None = None):
    """(status, value): 'object', 'not_object' or 'unparsable'.

    Standard JSON only: NaN and Infinity are rejected, surrounding white
    space is allowed, trailing text is not.  Objects become dicts, or ``pairs`` of
    their key/value tuples.
    """
    if line is None:
        return "unparsable", None
    try:
        try:
            value = json.loads(line, parse_constant=_reject_constant, parse_int=_integer,
                               object_pairs_hook=pairs)
        except RecursionError:
            value = read_deep(line, pairs or dict)
    except ValueError:
        return "unparsable", None
    return ("object" if isinstance(value, pairs or dict) else "not_object"), value


def _write_deep(value, ascii_only: bool) -> str:
    """Like ``json.dumps``, one piece after another."""
    pieces, waiting = [], [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, tuple):  # text between the values
            pieces.append(value[0])
        elif isinstance(value, dict) and value:
            parts = [part for key, inner in value.items()
                     for part in ((f", {json.dumps(key, ensure_ascii=ascii_only)}: ",), inner)]
            waiting += [("}",), *reversed(parts[1:]), ("{" + parts[0][0][2:],)]
        elif isinstance(value, list) and value:
            parts = [part for inner in value for part in ((", ",), inner)]
            waiting += [("]",), *reversed(parts[1:]), ("[",)]
        else:
            pieces.append(json.dumps(value, ensure_ascii=ascii_only))
    return "".join(pieces)


def write_strict(value) -> str:
    """A parsed value as JSON text; half of a surrogate pair is written escaped."""
    def write(ascii_only: bool) -> str:
        try:
            return json.dumps(value, ensure_ascii=ascii_only)
        except RecursionError:
            return _write_deep(value, ascii_only)

    text = write(False)
    try:
        text.encode()
    except UnicodeEncodeError:
        return write(True)
    return text


def clean_text(s: str) -> str:
    # Escaped lone surrogates are legal JSON but not encodable as UTF-8.
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def value_kind(v) -> str:
    """null, boolean, integer (within 64 bits), float, string, object or array."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer" if INT64_MIN <= v <= INT64_MAX else "float"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"
