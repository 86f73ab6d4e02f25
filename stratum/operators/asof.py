"""As-of join: attach to each row the version of another entity valid at its time.

Spark has no native as-of join.  A range condition inside a sort-merge join
compares every probe row with every version of its key, which explodes on a
hot key.  Instead the probes are first reduced to their distinct
``(key, time)`` pairs (a map-side combined aggregate), the version in force at
each pair is found with a window over the key (its size is bounded by the
number of distinct load times, not by row counts), and the answer is joined
back on the equality ``(key, time)``, which spreads a hot key over its times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_as_of(
    probes: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_time: str,
    columns: Sequence[str],
) -> DataFrame:
    """For each distinct (key, time) of ``probes`` the latest version with version_time <= time.

    ``versions`` holds at most one row per (key, version_time).  Returns
    ``key, time_col`` and the chosen ``columns`` (NULL when no version yet).
    """
    pairs = probes.select(F.col(key).alias("_k"), F.col(time_col).alias("_t")).where(
        F.col("_k").isNotNull()
    ).distinct()
    payload = F.struct(*[F.col(c) for c in columns])
    vers = versions.select(
        F.col(key).alias("_k"),
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_side"),
        payload.alias("_v"),
    )
    asks = pairs.select("_k", "_t", F.lit(1).alias("_side"), F.lit(None).cast(vers.schema["_v"].dataType).alias("_v"))
    w = (
        Window.partitionBy("_k")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = (
        vers.unionByName(asks)
        .withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
        .where(F.col("_side") == 1)
    )
    return resolved.select(
        F.col("_k").alias(key),
        F.col("_t").alias(time_col),
        *[F.col(f"_cur.{c}").alias(c) for c in columns],
    )


def as_of_join(
    left: DataFrame,
    versions: DataFrame,
    left_key: str,
    left_time: str,
    version_key: str,
    version_time: str,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Left-join ``left`` to the version of ``versions`` in force at ``left_time``.

    The chosen ``columns`` are added, renamed with ``prefix``; rows without a
    version (unknown key, NULL key, or only later versions) get NULLs.
    """
    probes = left.select(F.col(left_key).alias(version_key), F.col(left_time).alias("_probe_t"))
    resolved = resolve_as_of(probes, versions, version_key, "_probe_t", version_time, columns)
    resolved = resolved.select(
        F.col(version_key).alias("_rk"),
        F.col("_probe_t").alias("_rt"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    cond = (left[left_key] == resolved["_rk"]) & (left[left_time] == resolved["_rt"])
    return left.join(resolved, cond, "left").drop("_rk", "_rt")
