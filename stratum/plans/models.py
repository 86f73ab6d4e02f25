"""The layered models: silver and dimension projections, the booking fact and the mart.

Projections are DataFrame-to-DataFrame functions; the ``*_from_logs`` builders
compute a layer from whole delivery logs in one pass (a full rebuild), which is
what the run-by-run incremental refresh in :mod:`stratum.plans.pipeline` converges to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.expressions import price_tag, response_rate_quality, total_booking_amount
from stratum.operators.asof import as_of_join
from stratum.operators.history import versions_from_log
from stratum.operators.joins import left_join_spreading_nulls
from stratum.operators.incremental import latest_per_key
from stratum.schemas import BOOKINGS, HOSTS, LISTINGS, Entity


# ---------------------------------------------------------------- silver layer
def silver_hosts(bronze: DataFrame) -> DataFrame:
    """Host columns with the response-rate band; host_name passes through unchanged."""
    return bronze.select(
        "host_id",
        "host_name",
        "host_since",
        "is_superhost",
        "response_rate",
        response_rate_quality("response_rate").alias("response_rate_quality"),
        "created_at",
    )


def silver_listings(bronze: DataFrame) -> DataFrame:
    """Listing columns with the nightly price band."""
    return bronze.select(
        "listing_id",
        "host_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night",
        price_tag("price_per_night").alias("price_per_night_tag"),
        "created_at",
    )


def silver_bookings(bronze: DataFrame) -> DataFrame:
    """Booking columns; the booking total replaces its four inputs; cancelled rows stay."""
    return bronze.select(
        "booking_id",
        "listing_id",
        "booking_date",
        total_booking_amount().alias("total_booking_amount"),
        "booking_status",
        "created_at",
    )


SILVER = {"hosts": silver_hosts, "listings": silver_listings, "bookings": silver_bookings}


# ------------------------------------------------------------ gold dimensions
def dim_hosts(silver: DataFrame) -> DataFrame:
    return silver.select(
        "host_id",
        "host_name",
        "host_since",
        "is_superhost",
        "response_rate_quality",
        F.col("created_at").alias("hosts_created_at"),
    )


def dim_listings(silver: DataFrame) -> DataFrame:
    return silver.select(
        "listing_id",
        "property_type",
        "room_type",
        "city",
        "country",
        "accommodates",
        "bedrooms",
        "bathrooms",
        "price_per_night_tag",
        F.col("created_at").alias("listings_created_at"),
    )


def dim_bookings(silver: DataFrame) -> DataFrame:
    return silver.select(
        "booking_id",
        "booking_date",
        "booking_status",
        F.col("created_at").alias("booking_created_at"),
    )


DIMENSION = {"hosts": dim_hosts, "listings": dim_listings, "bookings": dim_bookings}
DIMENSION_TIME = {
    "hosts": "hosts_created_at",
    "listings": "listings_created_at",
    "bookings": "booking_created_at",
}
FACT_COLUMNS = [
    "booking_id",
    "total_booking_amount",
    "created_at",
    "listing_id",
    "price_per_night",
    "host_id",
    "response_rate",
]


# ------------------------------------------------------------ full rebuilds
def current_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Latest raw row per key (ties: last on the other columns, NULLs first)."""
    return latest_per_key(raw, entity.key)


def silver_from_log(raw: DataFrame, entity: Entity) -> DataFrame:
    return SILVER[entity.name](current_rows(raw, entity))


def dimension_from_log(raw: DataFrame, entity: Entity) -> DataFrame:
    return DIMENSION[entity.name](silver_from_log(raw, entity))


def snapshot_from_log(raw: DataFrame, entity: Entity) -> DataFrame:
    """Type-2 history of the silver rows, one version per key and load time."""
    return versions_from_log(raw, entity.key, "created_at", SILVER[entity.name])


def fact_lineage(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """The fact with how each row was matched: requested listing id and the listing's host id.

    Each booking is taken at its latest delivery R and joined to the listing as
    of R (its latest row with created_at <= R) and to that listing's host as
    of R.  Both lookups are resolved on the distinct (listing_id, R) pairs,
    whose number is bounded by listings times load runs, and the answer is
    joined back to the bookings once on that pair, which also spreads a hot
    listing over its load times.  The booking's date and status are carried
    along for the mart.
    """
    latest = silver_bookings(current_rows(bookings, BOOKINGS))
    # Versions are chosen on whole rows (ties broken in table order), then projected.
    return joined_as_of(latest, latest_per_key(listings, ["listing_id", "created_at"]), latest_per_key(hosts, ["host_id", "created_at"]))


def joined_as_of(latest: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Silver bookings joined to the listing and host as of each booking's load, see :func:`fact_lineage`.

    ``listings`` and ``hosts`` have one row per key and load.
    """
    listing_versions = listings.select(
        "listing_id", "created_at", "price_per_night", "host_id", F.col("listing_id").alias("matched_listing_id")
    )
    host_versions = hosts.select("host_id", "created_at", "response_rate", F.col("host_id").alias("matched_host_id"))
    pairs = latest.select("listing_id", "created_at").where(F.col("listing_id").isNotNull()).distinct()
    with_listing = as_of_join(
        pairs,
        listing_versions,
        "listing_id",
        "created_at",
        "listing_id",
        "created_at",
        ["matched_listing_id", "price_per_night", "host_id"],
        prefix="l_",
    )
    resolved = as_of_join(
        with_listing,
        host_versions,
        "l_host_id",
        "created_at",
        "host_id",
        "created_at",
        ["matched_host_id", "response_rate"],
        prefix="h_",
    ).select(
        F.col("listing_id").alias("_p_listing_id"),
        F.col("created_at").alias("_p_created_at"),
        "l_matched_listing_id",
        "l_price_per_night",
        "l_host_id",
        "h_matched_host_id",
        "h_response_rate",
    )
    joined = left_join_spreading_nulls(
        latest, resolved, [("listing_id", "_p_listing_id"), ("created_at", "_p_created_at")], ["booking_id"]
    )
    return joined.select(
        "booking_id",
        "total_booking_amount",
        "created_at",
        F.col("l_matched_listing_id").alias("listing_id"),
        F.col("l_price_per_night").alias("price_per_night"),
        F.col("h_matched_host_id").alias("host_id"),
        F.col("h_response_rate").alias("response_rate"),
        F.col("listing_id").alias("requested_listing_id"),
        F.col("l_host_id").alias("listing_host_id"),
        "booking_date",
        "booking_status",
    )


def fact_from_logs(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """The booking fact as the run-by-run refresh leaves it when every run completes.

    Ids come from the matched rows, so orphans carry NULL ids, and later
    listing or host rows do not change a booking until it is delivered again.
    """
    return fact_lineage(bookings, listings, hosts).select(*FACT_COLUMNS)


def fact_from_current(
    bookings_delta: DataFrame, listings_now: DataFrame, hosts_now: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Fact rows for new silver bookings joined to the listings and hosts as they stand now.

    ``carry`` names further booking columns to keep.

    Left joins with explicit conditions: the listing id comes from the listing
    side and the host id from the host side, so an unknown listing or host
    leaves its ids NULL instead of keeping the booking's.
    """
    listing_side = listings_now.select(
        F.col("listing_id").alias("l_listing_id"),
        F.col("price_per_night").alias("l_price_per_night"),
        F.col("host_id").alias("l_host_id"),
    )
    host_side = hosts_now.select(
        F.col("host_id").alias("h_host_id"), F.col("response_rate").alias("h_response_rate")
    )
    with_listing = left_join_spreading_nulls(bookings_delta, listing_side, [("listing_id", "l_listing_id")], ["booking_id"])
    joined = left_join_spreading_nulls(with_listing, host_side, [("l_host_id", "h_host_id")], ["booking_id"])
    return joined.select(
        "booking_id",
        "total_booking_amount",
        "created_at",
        F.col("l_listing_id").alias("listing_id"),
        F.col("l_price_per_night").alias("price_per_night"),
        F.col("h_host_id").alias("host_id"),
        F.col("h_response_rate").alias("response_rate"),
        *carry,
    )


OBT_COLUMNS = [
    "total_booking_amount",
    "price_per_night",
    "response_rate",
    "booking_id",
    "booking_date",
    "booking_status",
    "booking_created_at",
    "listing_id",
    "property_type",
    "room_type",
    "city",
    "country",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price_per_night_tag",
    "listings_created_at",
    "host_id",
    "host_name",
    "host_since",
    "is_superhost",
    "response_rate_quality",
    "hosts_created_at",
]


def obt(fact: DataFrame, d_bookings: DataFrame, d_listings: DataFrame, d_hosts: DataFrame, runs: str | None = None) -> DataFrame:
    """The wide reporting table: one row per fact row with its dimension attributes.

    With ``runs``, the tables are histories, and this column has a bit for each run after which a row stood (see
    :meth:`stratum.sources.warehouse.History.standing`).  The result then holds the reporting tables of all runs, a
    row of several of them once, with the column.

    Ids always come from the fact; unmatched or NULL ids give NULL attributes.
    Join strategy is left to adaptive execution: a dimension small enough at
    run time is broadcast, otherwise sort-merge with skewed partitions split.
    """

    def side(dimension: DataFrame, key: str, prefix: str) -> DataFrame:
        if runs:  # a key without attributes for the runs that did not know it yet
            known = dimension.groupBy(key).agg(F.bit_or(runs).alias(runs))
            dimension = dimension.unionByName(known.withColumn(runs, F.bitwise_not(runs)), allowMissingColumns=True)
        return dimension.select(*[F.col(c).alias(f"{prefix}_{c}") for c in dimension.columns])

    def common(prefix: str) -> Column:
        return F.col(runs).bitwiseAND(F.col(f"{prefix}_{runs}"))

    def matched(rows: DataFrame, prefix: str) -> DataFrame:
        """Joined rows, with the runs that the match holds for."""
        return rows.withColumn(runs, F.coalesce(common(prefix), F.col(runs))) if runs else rows

    together = lambda prefix: common(prefix) != 0 if runs else F.lit(True)
    same = F.col("booking_id") == F.col("db_booking_id")
    joined = matched(fact.join(side(d_bookings, "booking_id", "db"), same & together("db"), "left"), "db")
    for dimension, key, prefix in ((d_listings, "listing_id", "dl"), (d_hosts, "host_id", "dh")):
        on = [(key, f"{prefix}_{key}")]
        joined = left_join_spreading_nulls(joined, side(dimension, key, prefix), on, ["booking_id"], condition=together(prefix))
        joined = matched(joined, prefix)
    source = {
        "total_booking_amount": "f",
        "price_per_night": "f",
        "response_rate": "f",
        "booking_id": "f",
        "listing_id": "f",
        "host_id": "f",
        "booking_date": "db",
        "booking_status": "db",
        "booking_created_at": "db",
        "host_name": "dh",
        "host_since": "dh",
        "is_superhost": "dh",
        "response_rate_quality": "dh",
        "hosts_created_at": "dh",
    }
    def pick(c: str) -> F.Column:
        side = source.get(c, "dl")
        return (F.col(c) if side == "f" else F.col(f"{side}_{c}")).alias(c)

    return joined.select(*[pick(c) for c in OBT_COLUMNS], *([runs] if runs else []))


def obt_from_logs(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """The mart over whole logs.

    With every run complete, a booking's fact row and its booking dimension
    row come from the same latest booking row, so the booking attributes are
    carried through the fact build instead of joined back; only the listing
    and host dimensions are joined.
    """
    traced = fact_lineage(bookings, listings, hosts).withColumn("booking_created_at", F.col("created_at"))
    fact = traced.select(*FACT_COLUMNS, "booking_date", "booking_status", "booking_created_at")
    d_l = dimension_from_log(listings, LISTINGS)
    d_h = dimension_from_log(hosts, HOSTS)
    dl = d_l.select(*[F.col(c).alias(f"dl_{c}") for c in d_l.columns])
    dh = d_h.select(*[F.col(c).alias(f"dh_{c}") for c in d_h.columns])
    joined = left_join_spreading_nulls(fact, dl, [("listing_id", "dl_listing_id")], ["booking_id"])
    joined = left_join_spreading_nulls(joined, dh, [("host_id", "dh_host_id")], ["booking_id"])
    fact_side = set(FACT_COLUMNS) | {"booking_date", "booking_status", "booking_created_at"}
    host_side = {"host_name", "host_since", "is_superhost", "response_rate_quality", "hosts_created_at"}
    return joined.select(
        *[(F.col(c) if c in fact_side else F.col(f"dh_{c}") if c in host_side else F.col(f"dl_{c}")).alias(c) for c in OBT_COLUMNS]
    )


def clustered_by(df: DataFrame, column: str, key: str, tasks: int | None = None) -> DataFrame:
    """Lay rows out by ``column``: range-partitioned and sorted within each partition.

    Written this way, each file covers a narrow ``column`` range, so readers
    filtering on it skip whole files and row groups from Parquet statistics.
    ``key`` splits a value of ``column`` that most rows have over several files.
    The rows go to as many ``tasks``; by default, their size decides.
    """
    return df.repartitionByRange(*([tasks] if tasks else []), column, key).sortWithinPartitions(column)
