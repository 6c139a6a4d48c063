"""A brute-force reader of export lines with Python's csv module, for tests."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

HEADER_FIELDS = 29
MIN_FIELDS = 27
POSITIONS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 16, 19, 20, 21, 22, 23, 24, 25, 26]
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def parse_files(rows):
    """rows: iterable of (file_name, line_no, line). Returns (good, bad) lists."""
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    good, bad = [], []
    for name, items in files.items():
        items.sort()
        lines = [line for _, line in items]
        header = lines[0]
        reader = csv.reader(io.StringIO("\n".join(lines)), strict=False)
        consumed = 0
        for fields in reader:
            first = consumed + 1
            consumed = reader.line_num
            text = "\n".join(lines[first - 1 : consumed])
            if first == 1 or text == "" or text == header:
                continue
            if len(fields) < MIN_FIELDS:
                bad.append((name, first, "short_record", text))
            elif not re.fullmatch(r"[0-9]+", fields[0]) or int(fields[0]) >= 2**63:
                bad.append((name, first, "bad_key", text))
            else:
                f = fields + [None] * (HEADER_FIELDS - len(fields))
                vals = [None if f[p] in ("", None) else f[p] for p in POSITIONS]
                nums = [float(f[p]) if f[p] is not None and NUMBER.match(f[p]) else None for p in (27, 28)]
                good.append((name, first, int(fields[0]), *vals, *nums))
    return good, bad
