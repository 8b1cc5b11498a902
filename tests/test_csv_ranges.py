"""CSV files parsed in byte ranges give the records of the whole file, wherever the ranges are cut."""

import csv
import io
import random

from cargobay.sources import ranges


def _texts(seed: int):
    """Made-up CSV text with quotes, separators and all kinds of line breaks in any place."""
    rng = random.Random(seed)
    parts = ['"', '""', ",", "\n", "\r\n", "\r", "a", "è", "\U0001f600", "x,y", '"a\nb"', '"q""q",', "\n\n", ' "', "﻿"]
    for _ in range(400):
        yield "".join(rng.choice(parts) for _ in range(rng.randint(1, 40)))


def _whole(text: str):
    return [list(r) for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))]


def test_any_cut_gives_the_records_of_the_whole_text():
    for text in _texts(3):
        data = text.encode()
        marked = data.startswith(b"\xef\xbb\xbf")
        # A byte-order mark is never cut, as ranges are longer.
        for size in (3, 7, 1000) if marked else (1, 2, 3, 7, 1000):
            found, state = [], ranges.START
            for start in range(0, len(data), size):
                row = {"path": "f", "start": start, "end": min(len(data), start + size), "state": state, "width": 1}
                found += [r["fields"] for r in ranges._records(io.BytesIO(data), row, ",")]
                part = data[start:row["end"]]
                state = ranges.state_after(part[3:] if marked and not start else part, state, b",")
            assert found == _whole(text), (text, size)
