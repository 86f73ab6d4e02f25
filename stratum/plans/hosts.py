"""Reports on hosts over the whole time that listings were delivered, archive included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import is_cancelled, month_start
from stratum.operators.asof import as_of_join
from stratum.plans import models as M
from stratum.schemas import BOOKINGS, LISTINGS
from stratum.sources.tables import read_raw, read_table


def owned_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of a listing that names its host, from the archive and the current log."""
    columns = ["listing_id", "host_id", "created_at"]
    archive, log = read_table(spark, folder, "listing_archive"), read_raw(spark, folder, LISTINGS)
    return archive.select(*columns).unionByName(log.select(*columns)).where(F.col("host_id").isNotNull())


def month_number(time: str) -> Column:
    """Months since the year 0, so that months can be subtracted."""
    return F.year(time) * 12 + F.month(time) - 1


def host_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts by the month of their first delivery, and how many of them still deliver listings N months later.

    A host is reduced to its set of months, which the calendar bounds, before anything is counted.
    """
    months = owned_deliveries(spark, folder).select("host_id", month_number("created_at").alias("month"))
    hosts = months.groupBy("host_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = hosts.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    # From here on, rows are pairs of months.
    last = active.agg(F.max("month").alias("last"))
    start = active.where("month = cohort").select("cohort", F.col("active").alias("hosts"))
    grid = start.crossJoin(last).select("cohort", "hosts", F.explode(F.sequence("cohort", "last")).alias("month"))
    found = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("bigint").alias("months_later"),
        "hosts",
        found.alias("active_hosts"),
        (found / F.col("hosts")).alias("retention"),
    )


def host_earnings_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly earnings per host, each booking credited to the host who owned the listing when it was booked.

    A booking from before the listing's first delivery goes to its first host.  Owners are looked up once for each
    listing and booking date, whatever the number of bookings.
    """
    owners = owned_deliveries(spark, folder).groupBy("listing_id", "created_at").agg(F.max("host_id").alias("host_id"))
    ends = owners.groupBy(F.col("listing_id").alias("_listing_id")).agg(
        F.min_by("host_id", "created_at").alias("first_host"), F.max_by("host_id", "created_at").alias("last_host")
    )
    bookings = M.silver_from_log(read_raw(spark, folder, BOOKINGS), BOOKINGS).where("listing_id is not null and booking_date is not null")
    gross = F.when(~is_cancelled(), F.col("total_booking_amount"))
    # Bookings are summed by listing and date first, so that a listing with very many of them is one row a date.
    dated = bookings.groupBy("listing_id", "booking_date").agg(
        F.count("*").alias("bookings"), F.count_if(is_cancelled()).alias("cancelled"), F.sum(gross).alias("gross")
    )
    owned = as_of_join(dated, owners, "listing_id", "booking_date", "listing_id", "created_at", ["host_id"])
    owned = owned.join(ends, F.col("listing_id") == F.col("_listing_id")).withColumn("host_id", F.coalesce("host_id", "first_host"))
    return owned.groupBy("host_id", month_start("booking_date").alias("month")).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("cancelled").alias("cancelled"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("bigint").alias("gross_amount"),
        F.sum(F.when(F.col("host_id") != F.col("last_host"), F.col("bookings")).otherwise(0)).cast("bigint").alias("transferred"),
    )
