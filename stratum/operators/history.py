"""Type-2 history (SCD2): one row per key and version with a validity interval.

A version is opened by every strictly newer load time of a key, even when no
attribute changed; an equal or older load time is ignored; a key missing from
the current data stays open.  Intervals are ``[valid_from, valid_to)`` and the
open version ends at 9999-12-31.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import open_end, ts_literal, version_id
from stratum.operators.incremental import latest_per_key

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _with_history_columns(df: DataFrame, key: str, updated_at: str, valid_to) -> DataFrame:
    return df.select(
        *df.columns,
        version_id(key, updated_at).alias("scd_id"),
        F.col(updated_at).alias("updated_at"),
        F.col(updated_at).alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def versions_from_log(
    log: DataFrame,
    key: str,
    updated_at: str = "created_at",
    project: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Full history from a whole delivery log (the bulk form of :func:`scd2_merge`).

    One version per key and distinct load time, carrying the latest row at that
    time; ``valid_to`` is the next version's start.  The window runs over the
    versions of one key, whose number is bounded by the number of load runs.
    Equal to merging each run's current rows one run at a time.  ``project``
    maps the chosen raw rows to the tracked columns (the silver projection).
    """
    per_time = latest_per_key(log, [key, updated_at], order_col=updated_at)
    if project is not None:
        per_time = project(per_time)
    nxt = F.lead(F.col(updated_at)).over(Window.partitionBy(key).orderBy(updated_at))
    return _with_history_columns(per_time, key, updated_at, F.coalesce(nxt, open_end()))


def scd2_merge(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    updated_at: str = "created_at",
) -> DataFrame:
    """Merge the current rows (one per key) into the history.

    A new key opens a version; a strictly newer ``updated_at`` closes the open
    version at that instant and opens another; equal or older rows are ignored;
    keys absent from ``current`` stay as they are.
    """
    if history is None:
        return _with_history_columns(current, key, updated_at, open_end())
    opens = history.where(F.col("valid_to") == open_end()).select(
        F.col(key).alias("_hk"), F.col("valid_from").alias("_open_from")
    )
    touched = current.join(opens, current[key] == opens["_hk"], "left").where(
        F.col("_open_from").isNull() | (F.col(updated_at) > F.col("_open_from"))
    )
    new_versions = _with_history_columns(
        touched.select(*current.columns), key, updated_at, open_end()
    )
    closing = touched.where(F.col("_open_from").isNotNull()).select(
        F.col(key).alias("_ck"), F.col(updated_at).alias("_close_at")
    )
    cond = (history[key] == closing["_ck"]) & (history["valid_to"] == open_end())
    closed = history.join(closing, cond, "left").select(
        *[
            F.coalesce(F.col("_close_at"), F.col("valid_to")).alias("valid_to")
            if c == "valid_to"
            else history[c]
            for c in history.columns
        ]
    )
    return closed.unionByName(new_versions.select(*history.columns))


def opened(current: DataFrame, key: str, updated_at: str = "created_at") -> DataFrame:
    """Current rows as open versions."""
    return _with_history_columns(current, key, updated_at, open_end())


def ended(versions: DataFrame, updated_at: str = "created_at") -> DataFrame:
    """Versions beside the newer row that replaces them (``_new``, NULL if none does), ending when that begins."""
    return versions.withColumn("valid_to", F.coalesce(F.col(f"_new.{updated_at}"), F.col("valid_to")))


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Each key as it stood at ``at``: versions with valid_from <= at < valid_to."""
    t = ts_literal(at)
    return history.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))


# Longest period that versions are laid out by: 2^20 hours are more than a century.
LEVELS = 20
PERIOD = ["period_level", "period"]


def _hours(time: Column) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def by_period(history: DataFrame) -> DataFrame:
    """``history`` with the smallest period that holds each version's whole validity, to partition a stored table by.

    Periods of level n are 2^n hours long and follow each other from 1970.  Open versions are of level -1, by the hour
    at which they begin.
    """
    first, last = _hours(F.col("valid_from")), _hours(F.col("valid_to") - F.expr("interval 1 microsecond"))
    differ = F.bin(first.bitwiseXOR(last))
    level = F.when(F.col("valid_to") == open_end(), -1).when(first == last, 0).otherwise(F.least(F.length(differ), F.lit(LEVELS)))
    placed = history.withColumn("period_level", level.cast("int")).withColumn("_first", first)
    return placed.withColumn("period", F.expr("shiftright(_first, greatest(period_level, 0))").cast("long")).drop("_first")


def overlapping(stored: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The versions of a table partitioned :func:`by_period` that were valid at some time in ``[start, end)``.

    Only partitions of periods that overlap the interval are read: a few for each level, however long the history is.
    """
    hour = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    level, period = F.col("period_level"), F.col("period")
    near = (level == -1) & (period <= hour(end))
    for n in range(LEVELS):
        near = near | (level == n) & period.between(hour(start) >> n, hour(end) >> n)
    near = near | (level == LEVELS)
    return stored.where(near & (F.col("valid_from") < ts_literal(end)) & (F.col("valid_to") > ts_literal(start))).drop(*PERIOD)
