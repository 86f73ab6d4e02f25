"""Order-insensitive comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if not float(v).is_integer() else int(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA:
        return None
    return v


def rows_of(obj, columns: list[str]) -> Counter:
    """A multiset of normalized row tuples from a pandas frame or list of Rows/dicts."""
    if isinstance(obj, pd.DataFrame):
        records = obj[columns].astype(object).where(obj[columns].notna(), None).itertuples(index=False, name=None)
    else:
        records = ([r[c] for c in columns] for r in obj)
    return Counter(tuple(_norm(v) for v in rec) for rec in records)


def assert_same_rows(actual, expected, columns: list[str], show: int = 10) -> None:
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    if a != e:
        only_a = list((a - e).items())[:show]
        only_e = list((e - a).items())[:show]
        raise AssertionError(
            f"rows differ: {sum((a - e).values())} only in actual, {sum((e - a).values())} only in expected\n"
            f"actual-only: {only_a}\nexpected-only: {only_e}"
        )
