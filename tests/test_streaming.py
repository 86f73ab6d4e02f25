"""Streams over the booking log against batch computations of the same result."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions.expressions import is_cancelled, total_booking_amount
from stratum.operators.incremental import latest_per_key
from stratum.plans import models as M
from stratum.schemas import BOOKINGS
from stratum.session import scratch_path
from stratum.sources.tables import read_raw
from stratum.sources.warehouse import Warehouse
from stratum.streaming import bookings as S


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_equals_silver(spark, data_root):
    folder = f"{data_root}/odd"
    got = S.stream_bookings_upsert(spark, folder)
    assert _same(got, M.silver_from_log(read_raw(spark, folder, BOOKINGS), BOOKINGS))


def test_first_delivery_is_the_earliest_row(spark, data_root):
    folder = f"{data_root}/odd"
    got = S.stream_first_delivery(spark, folder)
    expected = latest_per_key(read_raw(spark, folder, BOOKINGS), "booking_id", ascending=True)
    assert _same(got, expected)


def test_hourly_totals_equal_batch_aggregate(spark, data_root):
    folder = f"{data_root}/odd"
    got = S.stream_hourly_load_totals(spark, folder)
    b = read_raw(spark, folder, BOOKINGS)
    expected = b.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.coalesce(F.sum(total_booking_amount()), F.lit(0)).cast("bigint").alias("amount"),
    )
    assert _same(got.select(expected.columns), expected)


def test_an_hour_is_emitted_once_when_it_is_over(spark, data_root):
    folder, root = f"{data_root}/sf0.001", scratch_path(spark, "test_hours")
    wh = Warehouse(spark, root)
    hours = sorted(r[0] for r in read_raw(spark, folder, BOOKINGS).select(F.date_trunc("hour", "created_at").cast("timestamp_ntz")).distinct().collect())
    emitted = []
    for now in (hours[5], hours[5] + dt.timedelta(minutes=59), hours[9] + dt.timedelta(hours=1)):
        S.hourly_totals_stream(S.read_log_stream(spark, folder), wh, f"{root}/checkpoint", now=now)
        emitted.append(sorted(r.window_start for r in wh.read("hourly_load_totals").collect()))
    assert emitted == [hours[:5], hours[:5], hours[:10]]
