"""Reports on the mart, the current tables and the histories.

All are declarative aggregates: grouped aggregates run with a map-side partial
step, so hot cities, listings or hosts are pre-reduced before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import is_cancelled, is_confirmed, iso_day_of_week, month_start, ts_literal
from stratum.operators.history import PERIOD, as_of, by_period, overlapping
from stratum.operators.incremental import latest_per_key
from stratum.plans import models as M
from stratum.plans.layers import raw_logs, run_load_ts
from stratum.schemas import BOOKINGS, ENTITIES, HOSTS, LISTINGS
from stratum.session import scratch_path
from stratum.sources.landing import assign_runs
from stratum.sources.tables import read_raw, read_table

# Buckets of the delay between a booking's date and the load that delivered it, in days.
LEAD_TIME_BUCKETS = [("0", 0, 0), ("1-3", 1, 3), ("4-30", 4, 30), ("31-365", 31, 365)]
TOP_LISTINGS_PER_CITY = 3
# Salt buckets for the first, per-(city, salt) top-k pass; spreads a hot city over tasks.
TOP_K_SALT_BUCKETS = 64


def mart(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_logs(spark, folder)
    return M.obt_from_logs(raw["bookings"], raw["listings"], raw["hosts"])


def _gross(amount: str = "total_booking_amount") -> F.Column:
    """Sum of non-NULL totals over rows not cancelled; 0 when there are none."""
    return F.coalesce(F.sum(F.when(~is_cancelled(), F.col(amount))), F.lit(0)).cast("bigint")


def _counts() -> list:
    return [F.count(F.lit(1)).alias("bookings"), F.count_if(is_cancelled()).alias("cancelled")]


def revenue_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations and gross amount per country, city and booking month."""
    m = mart(spark, folder).withColumn("month", month_start("booking_date"))
    return m.groupBy("country", "city", "month").agg(*_counts(), _gross().alias("gross_amount"))


def host_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: bookings, cancellations, gross amount, listings booked and average total."""
    m = mart(spark, folder).where(F.col("host_id").isNotNull())
    return m.groupBy("host_id").agg(
        *_counts(),
        _gross().alias("gross_amount"),
        F.countDistinct("listing_id").alias("listings_booked"),
        F.avg("total_booking_amount").alias("avg_total"),
        F.max("is_superhost").alias("is_superhost"),
    )


def listing_nights_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Nights booked (not cancelled) and bookings per listing and month, from current bookings."""
    b = latest_per_key(read_raw(spark, folder, BOOKINGS), "booking_id")
    b = b.where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull())
    return b.groupBy("listing_id", month_start("booking_date").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(F.when(~is_cancelled(), F.col("nights_booked"))), F.lit(0)).cast("bigint").alias("nights"),
        F.count_if(is_cancelled()).alias("cancelled"),
    )


def cancellation_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate by price band and host response quality."""
    m = mart(spark, folder)
    return m.groupBy("price_per_night_tag", "response_rate_quality").agg(*_counts()).withColumn(
        "cancel_rate", F.col("cancelled").cast("double") / F.col("bookings").cast("double")
    )


def top_listings_per_city(spark: SparkSession, folder: str, k: int = TOP_LISTINGS_PER_CITY) -> DataFrame:
    """The ``k`` listings with the highest gross amount in each city (ties: smaller id first).

    Two passes: the best ``k`` within each (city, salt) bucket, then the best
    ``k`` of those candidates per city, so a city with millions of listings
    is ranked across many tasks and the final window sees at most
    ``k * TOP_K_SALT_BUCKETS`` rows per city.
    """
    m = mart(spark, folder).where(F.col("city").isNotNull() & F.col("listing_id").isNotNull())
    per_listing = m.groupBy("city", "listing_id").agg(_gross().alias("gross_amount"))
    order = [F.col("gross_amount").desc(), F.col("listing_id").asc()]
    salted = per_listing.withColumn("_salt", F.pmod(F.xxhash64("listing_id"), F.lit(TOP_K_SALT_BUCKETS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("city", "_salt").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("city").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("city", F.col("rank").cast("int"), "listing_id", "gross_amount")


def revenue_rollup_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Gross amount by country and room type with country subtotals and a grand total."""
    m = mart(spark, folder)
    rolled = m.rollup("country", "room_type").agg(
        F.count(F.lit(1)).alias("bookings"), _gross().alias("gross_amount"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select("country", "room_type", level.alias("level"), "bookings", "gross_amount")


def lead_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw booking rows by days between the booking date and the load that delivered them."""
    b = read_raw(spark, folder, BOOKINGS)
    lag = F.datediff(F.to_date("created_at"), F.to_date("booking_date"))
    bucket = F.when(F.col("booking_date").isNull(), F.lit("unknown")).when(lag < 0, F.lit("future"))
    for name, lo, hi in LEAD_TIME_BUCKETS:
        bucket = bucket.when(lag.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit("over_365"))
    return (
        b.select(bucket.alias("bucket"), lag.alias("_lag"), "booking_id")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("booking_id").alias("bookings"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def orphan_bookings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why each fact row lacks a listing or host: missing id, never delivered, or delivered late."""
    raw = raw_logs(spark, folder)
    traced = M.fact_lineage(raw["bookings"], raw["listings"], raw["hosts"])
    first_listing = raw["listings"].groupBy("listing_id").agg(F.min("created_at").alias("_first_l"))
    first_host = raw["hosts"].groupBy("host_id").agg(F.min("created_at").alias("_first_h"))
    orphans = traced.where(F.col("listing_id").isNull() | F.col("host_id").isNull())
    j = orphans.join(
        first_listing, orphans["requested_listing_id"] == first_listing["listing_id"], "left"
    ).drop(first_listing["listing_id"])
    j = j.join(first_host, j["listing_host_id"] == first_host["host_id"], "left").drop(first_host["host_id"])
    reason = (
        F.when(F.col("requested_listing_id").isNull(), "no_listing_id")
        .when(F.col("_first_l").isNull(), "listing_never_delivered")
        .when(F.col("_first_l") > F.col("created_at"), "listing_late")
        .when(F.col("listing_host_id").isNull(), "no_host_id")
        .when(F.col("_first_h").isNull(), "host_never_delivered")
        .otherwise("host_late")
    )
    return j.select("booking_id", "requested_listing_id", reason.alias("reason"))


def late_listing_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose listing came only after the booking's load, joined to listing and host as they stand now.

    It says what a rebuild of the fact would repair; the stored fact stays as it is.
    """
    raw = raw_logs(spark, folder)
    orphans = M.fact_lineage(raw["bookings"], raw["listings"], raw["hosts"]).where("listing_id is null and requested_listing_id is not null")
    orphans = orphans.select("booking_id", "total_booking_amount", "created_at", F.col("requested_listing_id").alias("listing_id"))
    arrived = raw["listings"].groupBy(F.col("listing_id").alias("arrived_id")).agg(F.min("created_at").alias("listing_arrived_at"))
    repaired = M.fact_from_current(orphans, *(M.silver_from_log(raw[e.name], e) for e in (LISTINGS, HOSTS)))
    return repaired.join(arrived, F.col("listing_id") == F.col("arrived_id")).drop("arrived_id")


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per host on a current listing: listings, cities, average price and current superhost flag."""
    listings = latest_per_key(read_raw(spark, folder, LISTINGS), "listing_id").where(F.col("host_id").isNotNull())
    hosts = latest_per_key(read_raw(spark, folder, HOSTS), "host_id").select("host_id", "is_superhost")
    per_host = listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("city").alias("cities"),
        F.avg("price_per_night").alias("avg_price"),
    )
    return per_host.join(hosts, "host_id", "left").select("host_id", "listings", "cities", "avg_price", "is_superhost")


def _calendar(b: DataFrame) -> DataFrame:
    """Every calendar day between the earliest and latest non-NULL booking date.

    The day list is bounded by the calendar span, not by data volume.
    """
    bounds = b.agg(F.min(F.to_date("booking_date")).alias("lo"), F.max(F.to_date("booking_date")).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_day"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the booking date range, for joining the mart by day."""
    days = _calendar(read_raw(spark, folder, BOOKINGS))
    d = F.col("date_day")
    dow = iso_day_of_week(d)
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start"),
    )


def daily_bookings_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and cancellations per calendar day of the booking range, zero days included."""
    raw = read_raw(spark, folder, BOOKINGS)
    current = latest_per_key(raw, "booking_id").where(F.col("booking_date").isNotNull())
    daily = current.groupBy(F.to_date("booking_date").alias("date_day")).agg(*_counts())
    days = _calendar(raw)
    return days.join(daily, "date_day", "left").select(
        "date_day",
        iso_day_of_week("date_day").alias("day_of_week"),
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"),
    )


def load_volume_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys, new and re-delivered keys and exact repeats per run and entity."""
    runs = read_table(spark, folder, "load_runs").select("run_id", "load_ts")
    parts = []
    for e in ENTITIES:
        log = read_raw(spark, folder, e)
        whole = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = whole.groupBy(e.key, "created_at").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        first = per_key.groupBy(e.key).agg(F.min("created_at").alias("_first"))
        per_key = per_key.join(first, e.key)
        per_run = per_key.groupBy("created_at").agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_first") == F.col("created_at")).alias("new_keys"),
            F.sum("_distinct_rows").cast("bigint").alias("_whole"),
        )
        parts.append(per_run.select(F.lit(e.name).alias("entity"), "*"))
    volume = reduce(DataFrame.unionByName, parts)
    entities = F.array(*[F.lit(e.name) for e in ENTITIES])
    grid = runs.select("run_id", "load_ts", F.explode(entities).alias("entity"))
    j = grid.join(volume, (grid["entity"] == volume["entity"]) & (grid["load_ts"] == volume["created_at"]), "left")

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "run_id",
        grid["entity"],
        zero("rows").alias("rows"),
        zero("distinct_keys").alias("distinct_keys"),
        zero("new_keys").alias("new_keys"),
        (zero("distinct_keys") - zero("new_keys")).alias("redelivered_keys"),
        (zero("rows") - zero("_whole")).alias("exact_repeats"),
    )


def bookings_current_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every current booking with its current listing and host (ids from the matched side)."""
    raw = raw_logs(spark, folder)
    b = M.silver_bookings(latest_per_key(raw["bookings"], "booking_id"))
    l = latest_per_key(raw["listings"], "listing_id")
    h = latest_per_key(raw["hosts"], "host_id")
    return M.fact_from_current(b, l, h).select(
        "booking_id", "total_booking_amount", "listing_id", "price_per_night", "host_id", "response_rate"
    )


def _versions(spark: SparkSession, folder: str, entity) -> DataFrame:
    return M.snapshot_from_log(read_raw(spark, folder, entity), entity)


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing with two or more versions: price changes, first and current price."""
    v = _versions(spark, folder, LISTINGS)
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    v = v.select("listing_id", "valid_from", "price_per_night", F.lag("price_per_night").over(w).alias("_prev"),
                 F.row_number().over(w).alias("_n"))
    changed = (F.col("_n") > 1) & ~F.col("price_per_night").eqNullSafe(F.col("_prev"))
    agg = v.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(changed).alias("price_changes"),
        F.min_by("price_per_night", "valid_from").alias("first_price"),
        F.max_by("price_per_night", "valid_from").alias("current_price"),
    )
    return agg.where(F.col("versions") >= 2)


def superhost_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per load time, hosts that gained or lost superhost status against their previous version."""
    v = _versions(spark, folder, HOSTS)
    w = Window.partitionBy("host_id").orderBy("valid_from")
    v = v.select("valid_from", "is_superhost", F.lag("is_superhost").over(w).alias("_prev"))
    gained = (F.col("_prev") == F.lit(False)) & (F.col("is_superhost") == F.lit(True))
    lost = (F.col("_prev") == F.lit(True)) & (F.col("is_superhost") == F.lit(False))
    per = v.groupBy(F.col("valid_from").alias("load_ts")).agg(
        F.count_if(F.coalesce(gained, F.lit(False))).alias("gained"),
        F.count_if(F.coalesce(lost, F.lit(False))).alias("lost"),
    )
    return per.where((F.col("gained") > 0) | (F.col("lost") > 0))


def cancellations_after_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings confirmed in one version and cancelled in the next, with when each began."""
    v = _versions(spark, folder, BOOKINGS)
    w = Window.partitionBy("booking_id").orderBy("valid_from")
    v = v.select(
        "booking_id",
        "valid_from",
        "booking_status",
        F.lag("booking_status").over(w).alias("_prev_status"),
        F.lag("valid_from").over(w).alias("_prev_from"),
    )
    hit = is_confirmed("_prev_status") & is_cancelled("booking_status")
    return v.where(hit).select(
        "booking_id", F.col("_prev_from").alias("confirmed_from"), F.col("valid_from").alias("cancelled_at")
    )


def fact_drift_vs_current(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose frozen nightly price differs from the listing's current price."""
    raw = raw_logs(spark, folder)
    fact = M.fact_from_logs(raw["bookings"], raw["listings"], raw["hosts"]).where(F.col("listing_id").isNotNull())
    current = latest_per_key(raw["listings"], "listing_id").select(
        F.col("listing_id").alias("_lid"), F.col("price_per_night").alias("current_price")
    )
    j = fact.join(current, fact["listing_id"] == current["_lid"], "left")
    return j.where(~F.col("price_per_night").eqNullSafe(F.col("current_price"))).select(
        "booking_id", "listing_id", F.col("price_per_night").alias("fact_price"), "current_price"
    )


def approx_listings_per_city(spark: SparkSession, folder: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct listings booked per city, with exact row counts.

    Every city, small or large, gets one HyperLogLog sketch that is filled map-side and merged; sketches of few
    values are exact.
    """
    sketch = F.hll_sketch_agg("listing_id", F.lit(log2_buckets))
    return mart(spark, folder).groupBy("city").agg(F.count("*").alias("rows"), F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_listings"))


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of booking totals per country."""
    m = mart(spark, folder).where(F.col("total_booking_amount").isNotNull())
    q = F.percentile_approx("total_booking_amount", [0.5, 0.9], accuracy)
    return m.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def hosts_as_of(spark: SparkSession, folder: str, run_id: int = 36) -> DataFrame:
    """Each host as it stood at one run's load time, from the host history."""
    t = run_load_ts(spark, folder, run_id)
    v = _versions(spark, folder, HOSTS)
    cols = [c for c in v.columns if c not in ("scd_id", "updated_at")]
    return as_of(v, t).select(*cols)


def snapshot_as_of_range(spark: SparkSession, folder: str, first_run: int = 24, last_run: int = 48) -> DataFrame:
    """Every listing version that was valid at some time between two runs, for disputes about the price of a stay.

    The history is stored by periods of validity, so that the search skips the files of all other times.
    """
    start, end = (run_load_ts(spark, folder, run) for run in (first_run, last_run))
    path = f"{scratch_path(spark, 'listings_by_period')}/versions"
    by_period(_versions(spark, folder, LISTINGS)).hint("rebalance", *PERIOD).write.partitionBy(*PERIOD).parquet(path)
    return overlapping(spark.read.parquet(path), start, end).drop("scd_id", "updated_at")


def bookings_as_of(spark: SparkSession, folder: str, run_id: int = 36) -> DataFrame:
    """Bookings with listing and host attributes exactly as all three stood at one past instant."""
    t = run_load_ts(spark, folder, run_id)
    raw = raw_logs(spark, folder)
    # The latest row loaded by then is the row as it stood: later loads are not read and no history is built.
    state = {e.name: M.silver_from_log(raw[e.name].where(F.col("created_at") <= ts_literal(t)), e) for e in ENTITIES}
    b = state["bookings"].select("booking_id", "listing_id", "total_booking_amount", "booking_status")
    l = state["listings"].select(
        F.col("listing_id").alias("l_listing_id"),
        F.col("price_per_night"),
        F.col("price_per_night_tag"),
        F.col("city"),
        F.col("host_id").alias("l_host_id"),
    )
    h = state["hosts"].select(
        F.col("host_id").alias("h_host_id"), "is_superhost", "response_rate_quality"
    )
    j = b.join(l, b["listing_id"] == l["l_listing_id"], "left").join(h, F.col("l_host_id") == F.col("h_host_id"), "left")
    return j.select(
        "booking_id",
        "total_booking_amount",
        "booking_status",
        F.col("l_listing_id").alias("listing_id"),
        "price_per_night",
        "price_per_night_tag",
        "city",
        F.col("h_host_id").alias("host_id"),
        "is_superhost",
        "response_rate_quality",
    )


def booked_amount_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Gross booking amount (not cancelled) and live bookings as they stood after each run.

    Every booking version contributes its amount from the run that loaded it
    until the run that replaced it.  Instead of joining versions to every run
    they span, each version adds ``+amount`` at its first run and ``-amount``
    at the run of the next version; a running sum over the schedule (one row
    per hourly run) turns the per-run deltas into totals.  The work is one
    pass over the versions plus a window over the schedule.
    """
    runs = read_table(spark, folder, "load_runs").select("run_id", "load_ts")
    v = _versions(spark, folder, BOOKINGS).select(
        "valid_from",
        "valid_to",
        F.when(~is_cancelled(), F.coalesce("total_booking_amount", F.lit(0))).otherwise(F.lit(0)).alias("_amount"),
        F.when(~is_cancelled(), F.lit(1)).otherwise(F.lit(0)).alias("_live"),
    )
    starts = v.select(F.col("valid_from").alias("at"), "_amount", "_live")
    ends = v.where(F.col("valid_to") < F.lit("9999-12-31").cast("timestamp_ntz")).select(
        F.col("valid_to").alias("at"), (-F.col("_amount")).alias("_amount"), (-F.col("_live")).alias("_live")
    )
    per_time = starts.unionByName(ends).groupBy("at").agg(F.sum("_amount").alias("d_amount"), F.sum("_live").alias("d_live"))
    # Each change takes effect at the first run whose load time is at or after it.
    placed = assign_runs(per_time, runs, "at").where(F.col("run_id").isNotNull())
    per_run = placed.groupBy("run_id").agg(F.sum("d_amount").alias("d_amount"), F.sum("d_live").alias("d_live"))
    running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.join(per_run, "run_id", "left")
        .select(
            "run_id",
            "load_ts",
            F.sum(F.coalesce("d_live", F.lit(0))).over(running).cast("bigint").alias("live_bookings"),
            F.sum(F.coalesce("d_amount", F.lit(0))).over(running).cast("bigint").alias("gross_amount"),
        )
    )
