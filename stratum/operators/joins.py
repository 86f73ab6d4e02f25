"""Left joins that keep rows with NULL join keys from piling into one partition.

A NULL key never matches, yet a hash-partitioned join sends every such row to
the same partition; when a third of the left side has a NULL key (orphan
bookings, for instance) that one task does a third of the work.  Here those
rows get a flag that no right row carries and a key drawn from a
deterministic hash of their own columns, so they spread over many
partitions and still match nothing.  The hash is deterministic so a
recomputed map task routes every row exactly as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_BUCKETS = 1024


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    salt_columns: Sequence[str] | None = None,
    buckets: int = NULL_KEY_BUCKETS,
    condition: Column | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON every ``left_col = right_col`` pair of ``on``, and ``condition`` if there is one.

    The first key pair must be integral.  Output columns are those of both
    sides (callers keep names distinct); left rows with any NULL key get NULL
    right columns, as in a plain left join.
    """
    salt_columns = list(salt_columns or left.columns)
    any_null = F.lit(False)
    for lc, _ in on:
        any_null = any_null | F.col(lc).isNull()
    first_left, first_right = on[0]
    spread = (F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(buckets))).cast(
        left.schema[first_left].dataType
    )
    lk = left.select(
        "*",
        F.when(any_null, spread).otherwise(F.col(first_left)).alias("_lj_key"),
        any_null.alias("_lj_null"),
    )
    rk = right.select("*", F.col(first_right).alias("_rj_key"), F.lit(False).alias("_rj_null"))
    cond = (lk["_lj_key"] == rk["_rj_key"]) & (lk["_lj_null"] == rk["_rj_null"])
    for lc, rc in on[1:]:
        cond = cond & (lk[lc] == rk[rc])
    if condition is not None:
        cond = cond & condition
    return lk.join(rk, cond, "left").drop("_lj_key", "_lj_null", "_rj_key", "_rj_null")
