"""Edge cases of the column functions and the generic operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions.expressions import (
    clean_text,
    is_cancelled,
    iso_day_of_week,
    price_tag,
    response_rate_quality,
    total_booking_amount,
)
from stratum.operators.history import as_of, scd2_merge, versions_from_log
from stratum.operators.incremental import high_water_mark, hwm_filter, latest_per_key, newer_than, upsert, upsert_newest
from stratum.operators.quality import Check, duplicate_values, orphan_rows, run_checks

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)
T2 = dt.datetime(2026, 1, 3)


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_price_tag_bands_and_null(spark):
    df = spark.createDataFrame([(99,), (100,), (199,), (200,), (None,)], "p bigint")
    assert col_values(df, price_tag("p")) == ["low", "medium", "medium", "high", "high"]


def test_response_rate_quality_bands_and_null(spark):
    df = spark.createDataFrame([(96,), (95,), (81,), (80,), (61,), (60,), (None,)], "r bigint")
    assert col_values(df, response_rate_quality("r")) == ["Excellent", "Good", "Good", "Fair", "Fair", "Poor", "Poor"]


def test_total_is_null_when_any_input_is_null(spark):
    df = spark.createDataFrame([(2, 100, 5, 7), (None, 100, 5, 7), (2, 100, None, 7)], "n bigint, a bigint, s bigint, c bigint")
    assert col_values(df, total_booking_amount("n", "a", "s", "c")) == [212, None, None]


def test_cancelled_status_spellings(spark):
    df = spark.createDataFrame([("CANCELLED",), (" cancelled ",), ("confirmed ",), (None,), ("pending",)], "s string")
    assert col_values(df, is_cancelled("s")) == [True, True, False, False, False]


def test_clean_text_trims_collapses_and_is_idempotent(spark):
    df = spark.createDataFrame([(" \tPrivate   Room\r",), ("   ",), ("Ann lee",), (None,), ("Cafe  Ünïcode",)], "s string")
    once = col_values(df, clean_text("s"))
    assert once == ["Private Room", None, "Ann lee", None, "Cafe Ünïcode"]
    twice = [r[0] for r in df.select(clean_text(clean_text("s"))).collect()]
    assert twice == once


def test_iso_day_of_week(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 2),), (dt.date(2026, 2, 8),)], "d date")
    assert col_values(df, iso_day_of_week("d")) == [1, 7]


def test_latest_per_key_ties_go_to_row_sorting_last_nulls_first(spark):
    rows = [
        (1, "a", None, T0),
        (1, "b", 5, T1),
        (1, None, 9, T1),
        (1, "b", None, T1),
        (2, "z", 1, T0),
        (2, "z", 1, T0),
    ]
    df = spark.createDataFrame(rows, "k bigint, s string, n bigint, created_at timestamp_ntz")
    got = {r["k"]: (r["s"], r["n"]) for r in latest_per_key(df, "k").collect()}
    # At T1 for key 1: NULL sorts first, so "b" wins; between ("b", NULL) and ("b", 5), 5 sorts last.
    assert got == {1: ("b", 5), 2: ("z", 1)}
    earliest = {r["k"]: (r["s"], r["n"]) for r in latest_per_key(df, "k", ascending=True).collect()}
    assert earliest[1] == ("a", None)


def test_latest_per_key_is_idempotent(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/booking_records.parquet")
    once = latest_per_key(df, "booking_id")
    twice = latest_per_key(once, "booking_id")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_hwm_filter_excludes_the_mark_and_handles_missing_and_empty_targets(spark):
    src = spark.createDataFrame([(1, T0), (2, T1), (3, T2)], "k bigint, created_at timestamp_ntz")
    target = src.where(F.col("k") <= 2)
    assert sorted(r.k for r in hwm_filter(src, target).collect()) == [3]
    assert hwm_filter(src, None).count() == 3
    empty = src.limit(0)
    assert hwm_filter(src, empty).count() == 3
    assert newer_than(src, high_water_mark(empty, floor=None)).count() == 0


def test_upsert_overwrites_with_nulls_and_keeps_other_keys(spark):
    target = spark.createDataFrame([(1, "old", T0), (2, "keep", T0)], "k bigint, v string, created_at timestamp_ntz")
    delta = spark.createDataFrame([(1, None, T1), (3, "new", T1)], "k bigint, v string, created_at timestamp_ntz")
    got = {r.k: r.v for r in upsert(target, delta, "k").collect()}
    assert got == {1: None, 2: "keep", 3: "new"}


def test_upsert_newest_replay_changes_nothing(spark):
    target = spark.createDataFrame([(1, "new", T1)], "k bigint, v string, created_at timestamp_ntz")
    older = spark.createDataFrame([(1, "old", T0), (2, "x", T0)], "k bigint, v string, created_at timestamp_ntz")
    once = upsert_newest(target, older, "k")
    twice = upsert_newest(once, older, "k")
    assert {r.k: r.v for r in once.collect()} == {1: "new", 2: "x"}
    assert once.exceptAll(twice).count() == 0


def test_scd2_merge_rules(spark):
    schema = "k bigint, v string, created_at timestamp_ntz"
    h = scd2_merge(None, spark.createDataFrame([(1, "a", T0), (2, "b", T0)], schema), "k")
    # Key 1 re-delivered unchanged at a newer time opens a version; key 2 older is ignored; key 3 is new.
    h = scd2_merge(h, spark.createDataFrame([(1, "a", T1), (2, "old", dt.datetime(2025, 1, 1)), (3, "c", T1)], schema), "k")
    rows = sorted((r.k, r.valid_from, r.valid_to) for r in h.collect())
    end = dt.datetime(9999, 12, 31)
    assert rows == [(1, T0, T1), (1, T1, end), (2, T0, end), (3, T1, end)]
    assert h.select("scd_id").distinct().count() == 4
    assert {r.k for r in as_of(h, T0).collect()} == {1, 2}


def test_scd2_merge_run_by_run_equals_bulk_history(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/host_records.parquet")
    times = [r[0] for r in log.select("created_at").distinct().orderBy("created_at").collect()][:6]
    history = None
    for t in times:
        current = latest_per_key(log.where(F.col("created_at") <= F.lit(t)), "host_id")
        history = scd2_merge(history, current, "host_id").checkpoint()
    bulk = versions_from_log(log.where(F.col("created_at") <= F.lit(times[-1])), "host_id")
    cols = [c for c in bulk.columns]
    assert history.select(cols).exceptAll(bulk.select(cols)).count() == 0
    assert bulk.select(cols).exceptAll(history.select(cols)).count() == 0


def test_quality_checks_ignore_null_keys(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "id string, ref bigint")
    assert duplicate_values(child, "id").collect()[0]["occurrences"] == 2
    parent = spark.createDataFrame([(1,)], "ref bigint")
    kids = spark.createDataFrame([(1,), (None,), (5,)], "ref bigint")
    assert [r.ref for r in orphan_rows(kids, "ref", parent, "ref").collect()] == [5]


def test_not_empty_reports_one_row_for_an_empty_table(spark):
    full = spark.createDataFrame([(1,)], "k bigint")
    empty = full.limit(0)
    report = run_checks([Check("not_empty", "a"), Check("not_empty", "b"), Check("source_not_null", "a", "k")], {"a": full, "b": empty})
    got = {(r.check_name, r.table_name): r.failures for r in report.collect()}
    assert got == {("not_empty", "a"): 0, ("not_empty", "b"): 1, ("source_not_null", "a"): 0}


def test_unknown_check_type_is_rejected(spark):
    with pytest.raises(ValueError):
        run_checks([Check("bogus", "a", "k")], {"a": spark.createDataFrame([(1,)], "k bigint")})


def test_left_join_spreading_nulls_equals_plain_left_join(spark):
    from stratum.operators.joins import left_join_spreading_nulls

    left = spark.createDataFrame(
        [(f"b{i}", None if i % 3 == 0 else i % 7) for i in range(300)] + [("neg", -5)], "booking_id string, k bigint"
    )
    right = spark.createDataFrame([(i, f"v{i}") for i in range(-6, 5)] + [(None, "nul")], "rk bigint, v string")
    got = left_join_spreading_nulls(left, right, [("k", "rk")], ["booking_id"])
    plain = left.join(right, left["k"] == right["rk"], "left")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    # NULL-key rows no longer share one partition of a shuffled join.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shuffled = left_join_spreading_nulls(left, right, [("k", "rk")], ["booking_id"])
        nulls = shuffled.where("k IS NULL").select(F.spark_partition_id().alias("p")).distinct().count()
        plain_nulls = plain.where("k IS NULL").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_nulls == 1 and nulls > 1
