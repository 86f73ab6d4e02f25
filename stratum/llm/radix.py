"""Ranks by a distributed radix sort on integer keys.

Keys are read as digits, the last key's lowest digit first.  For each digit, a stable counting sort gives every row its
next position: blocks of rows count their digits, running sums over all blocks say where each digit of each block
begins, and a row's place among its equals in the block is added.  Only keys move, once for each digit, and no task
holds more than a block of one digit, whatever value most rows have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import scratch_path

# Bits of a digit, and rows of a block.
DIGIT, BLOCK = 12, 1 << 16


def _starts(counts: DataFrame) -> DataFrame:
    """Where the rows of each ``digit`` and ``block`` begin, from their numbers ``n``."""
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each value of a digit, so at most 4,096 in one window.
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", earlier(Window.partitionBy(F.lit(0)).orderBy("digit")).alias("before"))
    within = counts.select("digit", "block", earlier(Window.partitionBy("digit").orderBy("block")).alias("within"))
    return within.join(digits, "digit").select("digit", "block", (F.col("before") + F.col("within")).alias("start"))


def radix_ranks(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` (1, 2, 3 ...) in ascending order of ``keys``, the first key deciding first.

    Keys are 64-bit integers without NULLs whose values lie less than 2^63 apart.  Rows with equal keys follow each
    other in any order.  ``rows`` should be narrow: all of its columns are moved for every digit that varies.  No rows
    give no ranks.
    """
    folder = scratch_path(spark, "radix")
    rows.withColumn("position", F.monotonically_increasing_id()).write.parquet(f"{folder}/0")
    placed = spark.read.parquet(f"{folder}/0")
    ends = placed.agg(*(F.struct(F.min(key), F.max(key)) for key in keys)).first()
    digits = [
        F.shiftright(F.col(key) - low, shift).bitwiseAND((1 << DIGIT) - 1)
        for key, (low, high) in reversed(list(zip(keys, ends)))
        for shift in range(0, (high - low).bit_length() if low is not None else 0, DIGIT)
    ]
    # Without a varying digit, one pass still turns positions into ranks.
    for turn, digit in enumerate(digits or [F.lit(0)], start=1):
        dealt = placed.withColumn("digit", digit.cast("int")).withColumn("block", F.floor(F.col("position") / BLOCK))
        _starts(dealt.groupBy("digit", "block").agg(F.count("*").alias("n"))).write.parquet(f"{folder}/{turn}-starts")
        place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
        moved = dealt.withColumn("place", place).join(spark.read.parquet(f"{folder}/{turn}-starts"), ["digit", "block"])
        moved.select(*rows.columns, (F.col("start") + F.col("place")).alias("position")).write.parquet(f"{folder}/{turn}")
        placed = spark.read.parquet(f"{folder}/{turn}")
    return placed.select(*rows.columns, (F.col("position") + 1).alias("rank"))
