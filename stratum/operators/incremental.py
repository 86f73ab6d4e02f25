"""Incremental processing: high-water marks, latest row per key and keyed upserts.

Every function is DataFrame in, DataFrame out (or a small scalar) and works on
any table given its key and load-time column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.expressions import DEFAULT_FLOOR, ts_literal

_MISSING = object()


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str = "created_at",
    ascending: bool = False,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Ties go to the row that sorts last on the remaining columns in table order,
    ascending with NULLs first.  With ``ascending=True`` the earliest row wins,
    ties going to the row that sorts first.

    This is a ``max``/``min`` over a struct, a plain hash-partitioned aggregate
    with a map-side partial step: a hot key is reduced to one row per map task
    before the shuffle, so no task ever holds all rows of a key.
    """
    keys = _as_list(key)
    others = [c for c in df.columns if c not in keys and c != order_col]
    fields = others if order_col in keys else [order_col, *others]
    if not fields:
        return df.select(*keys).distinct()
    packed = F.struct(*[F.col(c) for c in fields])
    pick = F.min(packed) if ascending else F.max(packed)
    reduced = df.groupBy(*keys).agg(pick.alias("_row"))
    return reduced.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*df.columns)


def high_water_mark(
    target: DataFrame | None,
    column: str = "created_at",
    floor: dt.datetime | None = DEFAULT_FLOOR,
):
    """Largest ``column`` already in ``target``.

    Returns ``None`` when there is no target yet (the caller loads everything),
    ``floor`` when the target is empty, else the maximum.  The value is one
    aggregate row, so the following filter is a literal that reaches the scan.
    """
    if target is None:
        return _MISSING
    value = target.agg(F.max(column).alias("m")).first()["m"]
    return floor if value is None else value


def newer_than(
    source: DataFrame,
    mark,
    column: str = "created_at",
) -> DataFrame:
    """Rows of ``source`` strictly newer than a high-water mark.

    ``mark`` comes from :func:`high_water_mark`: a missing target keeps every
    row (initial full load); an empty target with no floor keeps none.
    """
    if mark is _MISSING:
        return source
    if mark is None:
        return source.limit(0)
    return source.where(F.col(column) > ts_literal(mark))


def hwm_filter(
    source: DataFrame,
    target: DataFrame | None,
    source_col: str = "created_at",
    target_col: str = "created_at",
    floor: dt.datetime | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Source rows strictly newer than the target's largest ``target_col``."""
    return newer_than(source, high_water_mark(target, target_col, floor), source_col)


def upsert(target: DataFrame | None, delta: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Merge ``delta`` into ``target`` by key.

    A key present in ``delta`` takes the delta row entirely, NULL attributes
    included; other target rows are kept; nothing is deleted.  ``delta`` must
    hold at most one row per key (reduce it with :func:`latest_per_key`).
    NULL keys are equal to each other.
    """
    if target is None:
        return delta
    keys = _as_list(key)
    new = delta.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = reduce(Column.__and__, [target[k].eqNullSafe(new[f"_new_{k}"]) for k in keys])
    kept = target.join(new, same, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def upsert_newest(
    target: DataFrame | None,
    delta: DataFrame,
    key: str | Sequence[str],
    order_col: str = "created_at",
) -> DataFrame:
    """Merge keeping, per key, whichever row is newest (ties: sorts last).

    Unlike :func:`upsert` the result does not depend on the order in which
    deltas arrive, and applying the same delta twice changes nothing, which is
    what a replayed streaming micro-batch needs.
    """
    if target is None:
        return latest_per_key(delta, key, order_col)
    return latest_per_key(target.unionByName(delta.select(*target.columns)), key, order_col)
