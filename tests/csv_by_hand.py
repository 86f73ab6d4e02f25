"""A character-by-character CSV reader used as an independent check of the Spark parser."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

NULLS = {"NULL", "null", "NA", ""}


def split_line(line: str) -> list[str | None]:
    if line.endswith("\r"):
        line = line[:-1]
    raw, cur, in_q, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '""'
                i += 2
                continue
            if ch == '"':
                in_q = False
            cur += ch
        elif ch == ",":
            raw.append(cur)
            cur = ""
        else:
            if ch == '"' and cur.strip(" ") == "":
                in_q = True
            cur += ch
        i += 1
    raw.append(cur)
    out = []
    for f in raw:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            out.append(t[1:-1].replace('""', '"'))
        elif t in NULLS:
            out.append(None)
        else:
            out.append(t)
    return out


def read_value(v: str | None, kind: str):
    """(ok, value) reading ``v`` as bigint, boolean, date, timestamp or string."""
    if v is None or kind == "string":
        return True, v
    if kind == "bigint":
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v):
            return False, None
        try:
            return True, int(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return False, None
    if kind == "boolean":
        low = v.lower()
        if low in ("true", "t", "yes", "y", "1"):
            return True, True
        if low in ("false", "f", "no", "n", "0"):
            return True, False
        return False, None
    if kind == "date":
        try:
            return (True, dt.date.fromisoformat(v)) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) else (False, None)
        except ValueError:
            return False, None
    if kind == "timestamp":
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?))?", v)
        if not m:
            return False, None
        try:
            return True, dt.datetime.fromisoformat(v.replace("T", " ") if m.group(2) else m.group(1))
        except ValueError:
            return False, None
    raise ValueError(kind)
