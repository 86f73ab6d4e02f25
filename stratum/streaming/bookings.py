"""Streams over the raw booking log.

Each job reads the log as a stream, keeps its progress and state in a
checkpoint folder, and writes through ``foreachBatch`` sinks that are
idempotent per micro-batch, so a restart or a replayed batch neither loses
nor double-counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import is_cancelled, total_booking_amount, ts_literal
from stratum.operators.incremental import latest_per_key, upsert_newest
from stratum.plans.models import silver_bookings
from stratum.schemas import RAW_BOOKINGS
from stratum.session import scratch_path
from stratum.sources.tables import table_path
from stratum.sources.warehouse import Warehouse


def read_log_stream(spark: SparkSession, folder: str, table: str = "booking_records", max_files: int | None = None) -> DataFrame:
    """A stored log table, one file or a folder of files, read as a stream with the fixed raw schema."""
    reader = spark.readStream.schema(RAW_BOOKINGS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern that only matches the table: Spark takes a single file as a stream's source by pattern only.
    return reader.parquet(table_path(folder, f"{table[:-1]}[{table[-1]}]"))


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_bookings_stream(stream: DataFrame, wh: Warehouse, checkpoint: str, table: str = "current_bookings"):
    """Keep the latest raw row per booking up to date, merging each micro-batch by booking_id.

    A stored row is replaced only by a newer one (greater created_at, or equal
    and sorting later on the other columns), so replaying a batch changes
    nothing and batches may merge in any order.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = latest_per_key(batch, "booking_id")
        wh.overwrite(table, upsert_newest(wh.read(table), delta, "booking_id"))

    return _run(stream.writeStream.foreachBatch(merge), checkpoint)


def hourly_totals(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Booking rows per one-hour window of load time, aligned to the hour.

    Without a watermark no row is ever dropped as late; the state is one small
    row per hour of load time.  Give ``watermark`` to bound it when loads can
    only arrive that much out of order.
    """
    if watermark:
        stream = stream.withWatermark("created_at", watermark)
    amount = total_booking_amount()
    return stream.groupBy(F.window("created_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_cancelled()).alias("cancelled_rows"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias("amount"),
    ).select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "rows", "cancelled_rows", "amount")


def hourly_totals_stream(
    stream: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    table: str = "hourly_load_totals",
    watermark: str | None = None,
    now: dt.datetime | None = None,
):
    """Total each hour of load time and emit it once, when it is over.

    Running totals are kept in a table of their own, where a micro-batch that is run again replaces what it wrote.
    Loads are stamped when they run, so an hour that lies before ``now`` (UTC, the clock by default) gets no more rows.
    """
    running = f"{table}_running"

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = wh.placed(batch, "window_start").persist()
        wh.merge(running, updated, "window_start")
        updated.unpersist()

    query = _run(hourly_totals(stream, watermark).writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    totals = wh.read(running)
    if totals is not None:
        over = ts_literal((now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) - dt.timedelta(hours=1))
        complete = totals.where(F.col("window_start") <= over)
        if wh.exists(table):
            complete = complete.join(wh.read(table).select("window_start"), "window_start", "left_anti")
        wh.append(table, complete)
    return query


_FIRST_COLUMNS = [f.name for f in RAW_BOOKINGS.fields]


def first_delivery_stream(stream: DataFrame, output: str, checkpoint: str):
    """Emit each booking once, with its first delivered row; later deliveries emit nothing.

    Each micro-batch is reduced to its earliest row per booking (ties: the row
    sorting first on the other columns, NULLs first) and anti-joined against
    the ids emitted by earlier batches, which are the durable output itself.
    A batch writes its own folder and ignores that folder when it looks up
    seen ids, so a replayed batch produces the same rows again.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        first = latest_per_key(batch, "booking_id", ascending=True)
        target = f"{output}/batch_id={batch_id}"
        if Warehouse(spark, output).path_exists(output):
            seen = spark.read.parquet(output).where(F.col("batch_id") != batch_id).select("booking_id")
            first = first.join(seen, "booking_id", "left_anti")
        first.select(*_FIRST_COLUMNS).write.mode("overwrite").parquet(target)

    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def silver_view(current_raw: DataFrame) -> DataFrame:
    """Silver booking columns of the current raw rows."""
    return silver_bookings(current_raw)


# ------------------------------------------------------------------ jobs
def stream_bookings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-booking table kept up to date from the booking log read as a stream."""
    root = scratch_path(spark, "stream_bookings_upsert")
    wh = Warehouse(spark, f"{root}/tables")
    current_bookings_stream(read_log_stream(spark, folder), wh, f"{root}/checkpoint")
    return silver_view(wh.read("current_bookings"))


def stream_hourly_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming totals of booking rows per hour of load time."""
    root = scratch_path(spark, "stream_hourly_load_totals")
    wh = Warehouse(spark, f"{root}/tables")
    hourly_totals_stream(read_log_stream(spark, folder), wh, f"{root}/checkpoint")
    return wh.read("hourly_load_totals")


def stream_first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking once, at its first delivery, for new-booking alerts."""
    root = scratch_path(spark, "stream_first_delivery")
    first_delivery_stream(read_log_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(*_FIRST_COLUMNS)
