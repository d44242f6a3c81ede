"""The strict JSON reader and writer for texts of any depth equal the standard library's."""

from __future__ import annotations

import json
import random
from reelframe.sources import json_text

# Made-up pieces of JSON and of numbers and times; most of their mixtures are broken.
PIECES = ["{", "}", "[", "]", '"a"', '"', "1", "-", "0", ".5", "e3", ",", ":", " ", "true", "null", "\n", "x",
          '"\\u00e9"', '"b":', '{"a":', "NaN"]
NUMBERS = [*"0123456789+-.:eET Z", "2021-02-3", "1:2:3", str(2 ** 63), str(2 ** 63 - 1), "true", "TRUE", " UTC", "٣"]


def _value(read, text):
    try:
        return [read(text)]
    except ValueError:
        return None


def test_any_text_is_read_and_written_alike():
    rng = random.Random(1)
    read = 0
    for _ in range(60_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 9)))
        want = _value(lambda t: json.loads(t, parse_constant=json_text._reject_constant), text)
        assert _value(json_text.read_deep, text) == want, text
        if want:
            read += 1
            assert json_text._write_deep(want[0], False) == json.dumps(want[0], ensure_ascii=False)
    assert read > 1000
