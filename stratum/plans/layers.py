"""Jobs that build the layered tables from the raw logs stored in a folder.

Each job takes ``(spark, folder)`` where ``folder`` holds the raw logs as
Parquet tables (``host_records``, ``listing_records``, ``booking_records``,
``load_runs``, ``quality_rules``).  Layers maintained run by run are built
with the same incremental stages as the hourly refresh, replayed over the
load times found in the logs, in a scratch warehouse under the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import DEFAULT_FLOOR, clean_text
from stratum.operators.incremental import hwm_filter, latest_per_key, upsert
from stratum.plans import models as M
from stratum.plans.pipeline import FACT, MART, Refresh, Run, dim_name, silver_name, snapshot_name
from stratum.schemas import BOOKINGS, ENTITIES, HOSTS, LISTINGS, Entity
from stratum.session import scratch_path
from stratum.sources.tables import read_raw, read_table
from stratum.sources.warehouse import Warehouse, buckets_for


def raw_logs(spark: SparkSession, folder: str, entities=ENTITIES) -> dict[str, DataFrame]:
    return {e.name: read_raw(spark, folder, e) for e in entities}


def run_load_ts(spark: SparkSession, folder: str, run_id: int) -> dt.datetime:
    """The load time of one scheduled run."""
    return read_table(spark, folder, "load_runs").where(F.col("run_id") == run_id).first()["load_ts"]


def replay(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    through: str,
    purpose: str,
    entities=ENTITIES,
    skip: tuple[str, ...] = (),
) -> Warehouse:
    """Run the incremental stages over the load times in the logs, in order.

    Runs are the distinct ``created_at`` values of the logs; each run stops
    after the ``through`` stage and leaves out the stages in ``skip``.
    Returns the scratch warehouse.
    """
    wh = Warehouse(spark, scratch_path(spark, purpose), buckets_for(*raw.values()))
    refresh = Refresh(spark, wh, raw, entities=entities, skip=skip)
    times = sorted(set().union(*[set(refresh.raw_load_times(e)) for e in entities]))
    refresh.run_all([Run(i, t, through) for i, t in enumerate(times, start=1)])
    return wh


def _bronze(spark: SparkSession, folder: str, e: Entity) -> DataFrame:
    raw = raw_logs(spark, folder, [e])
    return replay(spark, raw, "bronze", f"bronze_{e.name}", [e]).read(f"bronze_{e.name}")


def bronze_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only copy of the raw host log, appended run by run above the high-water mark."""
    return _bronze(spark, folder, HOSTS)


def bronze_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only copy of the raw listing log."""
    return _bronze(spark, folder, LISTINGS)


def bronze_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only copy of the raw booking log."""
    return _bronze(spark, folder, BOOKINGS)


def _silver(spark: SparkSession, folder: str, e: Entity) -> DataFrame:
    raw = raw_logs(spark, folder, [e])
    return replay(spark, raw, "silver", f"silver_{e.name}", [e]).read(silver_name(e))


def silver_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per host with its response-rate band, merged run by run."""
    return _silver(spark, folder, HOSTS)


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per listing with its price band, merged run by run."""
    return _silver(spark, folder, LISTINGS)


def silver_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per booking with its total amount, merged run by run."""
    return _silver(spark, folder, BOOKINGS)


def _dimension(spark: SparkSession, folder: str, e: Entity) -> DataFrame:
    raw = raw_logs(spark, folder, [e])
    return replay(spark, raw, "dimensions", f"dim_{e.name}", [e]).read(dim_name(e))


def dim_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Host dimension of the star schema, merged run by run from silver."""
    return _dimension(spark, folder, HOSTS)


def dim_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing dimension of the star schema."""
    return _dimension(spark, folder, LISTINGS)


def dim_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking dimension of the star schema."""
    return _dimension(spark, folder, BOOKINGS)


def fact_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Booking fact, merged run by run: each new booking is joined to its listing and host as they stand then."""
    return replay(spark, raw_logs(spark, folder), "fact", "fact_bookings", skip=("dimensions",)).read(FACT)


def obt_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The wide reporting table, rebuilt whole and stored by booking date."""
    raw = raw_logs(spark, folder)
    mart = M.clustered_by(M.obt_from_logs(raw["bookings"], raw["listings"], raw["hosts"]), "booking_date", "booking_id")
    return Warehouse(spark, scratch_path(spark, "obt_mart")).overwrite(MART, mart)


def _snapshot(spark: SparkSession, folder: str, e: Entity) -> DataFrame:
    raw = raw_logs(spark, folder, [e])
    return replay(spark, raw, "snapshots", f"{e.name}_snapshot", [e], skip=("dimensions",)).read(snapshot_name(e))


def hosts_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of hosts: one version per host and load time, merged run by run."""
    return _snapshot(spark, folder, HOSTS)


def listings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of listings, merged run by run."""
    return _snapshot(spark, folder, LISTINGS)


def bookings_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of bookings, merged run by run."""
    return _snapshot(spark, folder, BOOKINGS)


def hwm_filter_bookings(spark: SparkSession, folder: str, run_id: int = 36) -> DataFrame:
    """Booking rows strictly newer than what a target loaded through one run holds."""
    bookings = read_raw(spark, folder, BOOKINGS)
    t = run_load_ts(spark, folder, run_id)
    target = bookings.where(F.col("created_at") <= F.lit(t).cast("timestamp_ntz"))
    return hwm_filter(bookings, target, floor=DEFAULT_FLOOR)


def merge_listing_delta(spark: SparkSession, folder: str, run_id: int = 36) -> DataFrame:
    """Apply the listing delta of the run after ``run_id`` to the listings as of ``run_id``.

    The merged table is written to a new folder, never over the files it reads.
    """
    listings = read_raw(spark, folder, LISTINGS)
    t = run_load_ts(spark, folder, run_id)
    u = run_load_ts(spark, folder, run_id + 1)
    ts = F.col("created_at")
    target = M.silver_listings(latest_per_key(listings.where(ts <= F.lit(t).cast("timestamp_ntz")), "listing_id"))
    delta = M.silver_listings(
        latest_per_key(
            listings.where((ts > F.lit(t).cast("timestamp_ntz")) & (ts <= F.lit(u).cast("timestamp_ntz"))),
            "listing_id",
        )
    )
    wh = Warehouse(spark, scratch_path(spark, "merge_listing_delta"))
    wh.overwrite("listings", target)
    return wh.overwrite("listings", upsert(wh.read("listings"), delta, "listing_id"))


def dedup_latest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw booking log reduced to each booking's latest delivered row."""
    return latest_per_key(read_raw(spark, folder, BOOKINGS), "booking_id")


def clean_listing_text(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with outer white space trimmed and inner space runs collapsed in text fields."""
    listings = read_raw(spark, folder, LISTINGS)
    text = {"property_type", "room_type", "city", "country"}
    return listings.select(*[clean_text(c).alias(c) if c in text else F.col(c) for c in listings.columns])
