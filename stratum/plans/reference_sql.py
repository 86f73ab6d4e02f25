"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing them.

Each constant is a complete query over the stored tables registered as views
under their own names (``host_records``, ``listing_records``,
``booking_records``, ``landing_lines``, ``load_runs``, ``quality_rules``).
They are written the brute-force way (window ranking, range joins) and are
independent of the Spark implementations they check.  Shared pieces are the
``*_CTE`` fragments.
"""

# Latest row per key: greatest created_at, ties to the row sorting last on the
# other columns in table order (ascending, NULLs first).
LATEST_HOSTS_CTE = """latest_hosts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY created_at DESC,
      host_name DESC NULLS LAST, host_since DESC NULLS LAST, is_superhost DESC NULLS LAST,
      response_rate DESC NULLS LAST) AS rn
    FROM host_records) WHERE rn = 1)"""

LATEST_LISTINGS_CTE = """latest_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY created_at DESC,
      host_id DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
      city DESC NULLS LAST, country DESC NULLS LAST, accommodates DESC NULLS LAST,
      bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, price_per_night DESC NULLS LAST) AS rn
    FROM listing_records) WHERE rn = 1)"""

LATEST_BOOKINGS_CTE = """latest_bookings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC,
      listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST,
      booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST,
      booking_status DESC NULLS LAST) AS rn
    FROM booking_records) WHERE rn = 1)"""

# One version per key and load time (latest row at that time), with its validity interval.
VERSION_ORDER = {
    "host": "host_name DESC NULLS LAST, host_since DESC NULLS LAST, is_superhost DESC NULLS LAST, response_rate DESC NULLS LAST",
    "listing": "host_id DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST, city DESC NULLS LAST, "
    "country DESC NULLS LAST, accommodates DESC NULLS LAST, bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, "
    "price_per_night DESC NULLS LAST",
    "booking": "listing_id DESC NULLS LAST, booking_date DESC NULLS LAST, nights_booked DESC NULLS LAST, "
    "booking_amount DESC NULLS LAST, cleaning_fee DESC NULLS LAST, service_fee DESC NULLS LAST, booking_status DESC NULLS LAST",
}
HOST_VERSIONS_CTE = f"""host_versions AS (
  SELECT * EXCLUDE (rn), lead(created_at) OVER (PARTITION BY host_id ORDER BY created_at) AS next_from FROM (
    SELECT *, row_number() OVER (PARTITION BY host_id, created_at ORDER BY {VERSION_ORDER['host']}) AS rn
    FROM host_records) WHERE rn = 1)"""
LISTING_VERSIONS_CTE = f"""listing_versions AS (
  SELECT * EXCLUDE (rn), lead(created_at) OVER (PARTITION BY listing_id ORDER BY created_at) AS next_from FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, created_at ORDER BY {VERSION_ORDER['listing']}) AS rn
    FROM listing_records) WHERE rn = 1)"""
BOOKING_VERSIONS_CTE = f"""booking_versions AS (
  SELECT * EXCLUDE (rn), lead(created_at) OVER (PARTITION BY booking_id ORDER BY created_at) AS next_from FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id, created_at ORDER BY {VERSION_ORDER['booking']}) AS rn
    FROM booking_records) WHERE rn = 1)"""

PRICE_TAG = "CASE WHEN {c} < 100 THEN 'low' WHEN {c} < 200 THEN 'medium' ELSE 'high' END"
RATE_QUALITY = "CASE WHEN {c} > 95 THEN 'Excellent' WHEN {c} > 80 THEN 'Good' WHEN {c} > 60 THEN 'Fair' ELSE 'Poor' END"
TOTAL = "(nights_booked * booking_amount + service_fee + cleaning_fee)"
CANCELLED = "coalesce(lower(trim(booking_status)) = 'cancelled', false)"
CONFIRMED = "coalesce(lower(trim(booking_status)) = 'confirmed', false)"

# The fact: each booking's latest row R joined to the listing and host as of R.
FACT_CTE = f"""{LATEST_BOOKINGS_CTE},
{LISTING_VERSIONS_CTE},
{HOST_VERSIONS_CTE},
fact_listing AS (
  SELECT b.booking_id, v.listing_id, v.price_per_night, v.host_id AS listing_host_id
  FROM latest_bookings b JOIN listing_versions v
    ON v.listing_id = b.listing_id AND v.created_at <= b.created_at
   AND (v.next_from IS NULL OR b.created_at < v.next_from)),
fact_host AS (
  SELECT b.booking_id, h.host_id, h.response_rate
  FROM latest_bookings b JOIN fact_listing fl USING (booking_id)
  JOIN host_versions h ON h.host_id = fl.listing_host_id AND h.created_at <= b.created_at
   AND (h.next_from IS NULL OR b.created_at < h.next_from)),
fact AS (
  SELECT b.booking_id, {TOTAL} AS total_booking_amount, b.created_at,
         fl.listing_id, fl.price_per_night, fh.host_id, fh.response_rate,
         b.listing_id AS requested_listing_id, fl.listing_host_id
  FROM latest_bookings b LEFT JOIN fact_listing fl USING (booking_id) LEFT JOIN fact_host fh USING (booking_id))"""

DIMS_CTE = f"""{LATEST_HOSTS_CTE},
{LATEST_LISTINGS_CTE},
dim_hosts AS (
  SELECT host_id, host_name, host_since, is_superhost, {RATE_QUALITY.format(c='response_rate')} AS response_rate_quality,
         created_at AS hosts_created_at FROM latest_hosts),
dim_listings AS (
  SELECT listing_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
         {PRICE_TAG.format(c='price_per_night')} AS price_per_night_tag, created_at AS listings_created_at FROM latest_listings),
dim_bookings AS (
  SELECT booking_id, booking_date, booking_status, created_at AS booking_created_at FROM latest_bookings)"""

MART_CTE = f"""{FACT_CTE},
{DIMS_CTE},
mart AS (
  SELECT f.total_booking_amount, f.price_per_night, f.response_rate, f.booking_id, db.booking_date, db.booking_status,
         db.booking_created_at, f.listing_id, dl.property_type, dl.room_type, dl.city, dl.country, dl.accommodates,
         dl.bedrooms, dl.bathrooms, dl.price_per_night_tag, dl.listings_created_at, f.host_id, dh.host_name,
         dh.host_since, dh.is_superhost, dh.response_rate_quality, dh.hosts_created_at
  FROM fact f LEFT JOIN dim_bookings db ON db.booking_id = f.booking_id
  LEFT JOIN dim_listings dl ON dl.listing_id = f.listing_id
  LEFT JOIN dim_hosts dh ON dh.host_id = f.host_id)"""

GROSS = f"coalesce(sum(CASE WHEN NOT {CANCELLED} THEN total_booking_amount END), 0)::BIGINT"
RUN_36 = "(SELECT load_ts FROM load_runs WHERE run_id = 36)"
RUN_37 = "(SELECT load_ts FROM load_runs WHERE run_id = 37)"

# ------------------------------------------------------------------ layers
BRONZE_HOSTS = "SELECT * FROM host_records"
BRONZE_LISTINGS = "SELECT * FROM listing_records"
BRONZE_BOOKINGS = "SELECT * FROM booking_records"
SILVER_HOSTS = f"""WITH {LATEST_HOSTS_CTE}
SELECT host_id, host_name, host_since, is_superhost, response_rate,
       {RATE_QUALITY.format(c='response_rate')} AS response_rate_quality, created_at FROM latest_hosts"""
SILVER_LISTINGS = f"""WITH {LATEST_LISTINGS_CTE}
SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
       price_per_night, {PRICE_TAG.format(c='price_per_night')} AS price_per_night_tag, created_at FROM latest_listings"""
SILVER_BOOKINGS = f"""WITH {LATEST_BOOKINGS_CTE}
SELECT booking_id, listing_id, booking_date, {TOTAL} AS total_booking_amount, booking_status, created_at
FROM latest_bookings"""
DIM_HOSTS = f"WITH {DIMS_CTE} SELECT * FROM dim_hosts"
DIM_LISTINGS = f"WITH {DIMS_CTE} SELECT * FROM dim_listings"
DIM_BOOKINGS = f"""WITH {LATEST_BOOKINGS_CTE}
SELECT booking_id, booking_date, booking_status, created_at AS booking_created_at FROM latest_bookings"""
FACT_BOOKINGS = f"""WITH {FACT_CTE}
SELECT booking_id, total_booking_amount, created_at, listing_id, price_per_night, host_id, response_rate FROM fact"""
OBT_MART = f"WITH {MART_CTE} SELECT * FROM mart"
HWM_FILTER = f"""SELECT * FROM booking_records
WHERE created_at > (SELECT coalesce(max(created_at), TIMESTAMP '1900-01-01 00:00:00')
                    FROM booking_records WHERE created_at <= {RUN_36})"""
MERGE_LISTING_DELTA = f"""WITH ranked AS (
  SELECT *, CASE WHEN created_at <= {RUN_36} THEN 0 ELSE 1 END AS part FROM listing_records
  WHERE created_at <= {RUN_37}),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id, part ORDER BY created_at DESC, {VERSION_ORDER['listing']}) AS rn
    FROM ranked) WHERE rn = 1),
merged AS (
  SELECT * EXCLUDE (rn2) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY part DESC) AS rn2 FROM latest) WHERE rn2 = 1)
SELECT listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
       price_per_night, {PRICE_TAG.format(c='price_per_night')} AS price_per_night_tag, created_at FROM merged"""
DEDUP_LATEST_BOOKINGS = f"WITH {LATEST_BOOKINGS_CTE} SELECT * FROM latest_bookings"
_CLEAN = "nullif(regexp_replace(regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), ' {{2,}}', ' ', 'g'), '')"
CLEAN_LISTING_TEXT = f"""SELECT listing_id, host_id, {_CLEAN.format(c='property_type')} AS property_type,
  {_CLEAN.format(c='room_type')} AS room_type, {_CLEAN.format(c='city')} AS city, {_CLEAN.format(c='country')} AS country,
  accommodates, bedrooms, bathrooms, price_per_night, created_at FROM listing_records"""

# ------------------------------------------------------------------ checks
CHECK_SOURCE_NOT_NULL = """
SELECT 'host_records' AS table_name, 'host_id' AS column_name, count_if(host_id IS NULL) AS failures FROM host_records
UNION ALL SELECT 'listing_records', 'listing_id', count_if(listing_id IS NULL) FROM listing_records
UNION ALL SELECT 'booking_records', 'booking_id', count_if(booking_id IS NULL) FROM booking_records"""
CHECK_NOT_EMPTY = """SELECT * FROM (
  SELECT 'host_records' AS table_name, count(*) AS row_count FROM host_records
  UNION ALL SELECT 'listing_records', count(*) FROM listing_records
  UNION ALL SELECT 'booking_records', count(*) FROM booking_records) WHERE row_count = 0"""
CHECK_FACT_NOT_NULL = f"""WITH {FACT_CTE}
SELECT 'booking_id' AS column_name, count_if(booking_id IS NULL) AS failures FROM fact
UNION ALL SELECT 'total_booking_amount', count_if(total_booking_amount IS NULL) FROM fact
UNION ALL SELECT 'listing_id', count_if(listing_id IS NULL) FROM fact
UNION ALL SELECT 'host_id', count_if(host_id IS NULL) FROM fact"""
CHECK_FACT_UNIQUE = f"""WITH {FACT_CTE}
SELECT booking_id, count(*) AS occurrences FROM fact WHERE booking_id IS NOT NULL
GROUP BY booking_id HAVING count(*) > 1"""
CHECK_FACT_RELATIONSHIPS = f"""WITH {FACT_CTE}, {DIMS_CTE}
SELECT booking_id, 'listing_id' AS column_name, listing_id AS value FROM fact
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM dim_listings WHERE listing_id IS NOT NULL)
UNION ALL
SELECT booking_id, 'host_id', host_id FROM fact
WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM dim_hosts WHERE host_id IS NOT NULL)"""
SOURCE_GATE = """
SELECT 'source_not_null' AS check_name, 'host_records' AS table_name, 'host_id' AS column_name, count_if(host_id IS NULL) AS failures FROM host_records
UNION ALL SELECT 'source_not_null', 'listing_records', 'listing_id', count_if(listing_id IS NULL) FROM listing_records
UNION ALL SELECT 'source_not_null', 'booking_records', 'booking_id', count_if(booking_id IS NULL) FROM booking_records
UNION ALL SELECT 'not_empty', 'host_records', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM host_records
UNION ALL SELECT 'not_empty', 'listing_records', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM listing_records
UNION ALL SELECT 'not_empty', 'booking_records', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM booking_records"""
MODEL_GATE = f"""WITH {FACT_CTE}, {DIMS_CTE}
SELECT 'not_null' AS check_name, 'fact' AS table_name, 'booking_id' AS column_name, count_if(booking_id IS NULL) AS failures FROM fact
UNION ALL SELECT 'not_null', 'fact', 'total_booking_amount', count_if(total_booking_amount IS NULL) FROM fact
UNION ALL SELECT 'not_null', 'fact', 'listing_id', count_if(listing_id IS NULL) FROM fact
UNION ALL SELECT 'not_null', 'fact', 'host_id', count_if(host_id IS NULL) FROM fact
UNION ALL SELECT 'unique', 'fact', 'booking_id', count(*) FROM (
  SELECT booking_id FROM fact WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1)
UNION ALL SELECT 'relationships', 'fact', 'listing_id', count(*) FROM fact
  WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM dim_listings WHERE listing_id IS NOT NULL)
UNION ALL SELECT 'relationships', 'fact', 'host_id', count(*) FROM fact
  WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM dim_hosts WHERE host_id IS NOT NULL)"""
SAME_RUN_KEY_CONFLICTS = """
SELECT 'host_records' AS table_name, CAST(host_id AS VARCHAR) AS key_value, created_at,
       count(DISTINCT (host_name, host_since, is_superhost, response_rate)) AS distinct_rows, count(*) AS rows
FROM host_records GROUP BY host_id, created_at HAVING distinct_rows >= 2
UNION ALL
SELECT 'listing_records', CAST(listing_id AS VARCHAR), created_at,
       count(DISTINCT (host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night)), count(*)
FROM listing_records GROUP BY listing_id, created_at HAVING count(DISTINCT (host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms, price_per_night)) >= 2
UNION ALL
SELECT 'booking_records', booking_id, created_at,
       count(DISTINCT (listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status)), count(*)
FROM booking_records GROUP BY booking_id, created_at HAVING count(DISTINCT (listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee, booking_status)) >= 2"""

# ------------------------------------------------------------------ reports
REVENUE_BY_CITY_MONTH = f"""WITH {MART_CTE}
SELECT country, city, date_trunc('month', booking_date)::DATE AS month, count(*) AS bookings,
       count_if({CANCELLED}) AS cancelled, {GROSS} AS gross_amount
FROM mart GROUP BY ALL"""
HOST_PERFORMANCE = f"""WITH {MART_CTE}
SELECT host_id, count(*) AS bookings, count_if({CANCELLED}) AS cancelled, {GROSS} AS gross_amount,
       count(DISTINCT listing_id) AS listings_booked, avg(total_booking_amount)::DOUBLE AS avg_total,
       bool_or(is_superhost) AS is_superhost
FROM mart WHERE host_id IS NOT NULL GROUP BY host_id"""
LISTING_NIGHTS_BY_MONTH = f"""WITH {LATEST_BOOKINGS_CTE}
SELECT listing_id, date_trunc('month', booking_date)::DATE AS month, count(*) AS bookings,
       coalesce(sum(CASE WHEN NOT {CANCELLED} THEN nights_booked END), 0)::BIGINT AS nights,
       count_if({CANCELLED}) AS cancelled
FROM latest_bookings WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY ALL"""
CANCELLATION_BY_BAND = f"""WITH {MART_CTE}
SELECT price_per_night_tag, response_rate_quality, count(*) AS bookings, count_if({CANCELLED}) AS cancelled,
       count_if({CANCELLED})::DOUBLE / count(*)::DOUBLE AS cancel_rate
FROM mart GROUP BY ALL"""
TOP_LISTINGS_PER_CITY = f"""WITH {MART_CTE},
per AS (SELECT city, listing_id, {GROSS} AS gross_amount FROM mart
        WHERE city IS NOT NULL AND listing_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY gross_amount DESC, listing_id ASC) AS rank FROM per)
SELECT city, rank::INTEGER AS rank, listing_id, gross_amount FROM ranked WHERE rank <= 3"""
REVENUE_ROLLUP_GEOGRAPHY = f"""WITH {MART_CTE}
SELECT country, room_type, 0 AS level, count(*) AS bookings, {GROSS} AS gross_amount FROM mart GROUP BY country, room_type
UNION ALL SELECT country, NULL, 1, count(*), {GROSS} FROM mart GROUP BY country
UNION ALL SELECT NULL, NULL, 2, count(*), {GROSS} FROM mart"""
LEAD_TIME_PROFILE = """WITH t AS (
  SELECT booking_id, booking_date, date_diff('day', booking_date::DATE, created_at::DATE) AS lag FROM booking_records),
b AS (SELECT *, CASE WHEN booking_date IS NULL THEN 'unknown' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN '0'
  WHEN lag <= 3 THEN '1-3' WHEN lag <= 30 THEN '4-30' WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END AS bucket FROM t)
SELECT bucket, count(*) AS rows, count(DISTINCT booking_id) AS bookings, max(lag)::INTEGER AS max_lag_days FROM b GROUP BY bucket"""
ORPHAN_BOOKINGS_REPORT = f"""WITH {FACT_CTE},
first_l AS (SELECT listing_id, min(created_at) AS first_at FROM listing_records GROUP BY listing_id),
first_h AS (SELECT host_id, min(created_at) AS first_at FROM host_records GROUP BY host_id)
SELECT f.booking_id, f.requested_listing_id,
  CASE WHEN f.requested_listing_id IS NULL THEN 'no_listing_id'
       WHEN fl.first_at IS NULL THEN 'listing_never_delivered'
       WHEN fl.first_at > f.created_at THEN 'listing_late'
       WHEN f.listing_host_id IS NULL THEN 'no_host_id'
       WHEN fh.first_at IS NULL THEN 'host_never_delivered'
       ELSE 'host_late' END AS reason
FROM fact f LEFT JOIN first_l fl ON fl.listing_id = f.requested_listing_id
LEFT JOIN first_h fh ON fh.host_id = f.listing_host_id
WHERE f.listing_id IS NULL OR f.host_id IS NULL"""
HOST_PORTFOLIO = f"""WITH {LATEST_LISTINGS_CTE}, {LATEST_HOSTS_CTE}
SELECT l.host_id, count(*) AS listings, count(DISTINCT l.city) AS cities, avg(l.price_per_night)::DOUBLE AS avg_price,
       any_value(h.is_superhost) AS is_superhost
FROM latest_listings l LEFT JOIN latest_hosts h ON h.host_id = l.host_id
WHERE l.host_id IS NOT NULL GROUP BY l.host_id"""
CALENDAR_CTE = """days AS (
  SELECT unnest(generate_series(min(booking_date)::DATE, max(booking_date)::DATE, INTERVAL 1 DAY))::DATE AS date_day
  FROM booking_records HAVING min(booking_date) IS NOT NULL)"""
DIM_DATE = f"""WITH {CALENDAR_CTE}
SELECT date_day, year(date_day)::INTEGER AS year, quarter(date_day)::INTEGER AS quarter, month(date_day)::INTEGER AS month,
       day(date_day)::INTEGER AS day_of_month, isodow(date_day)::INTEGER AS day_of_week, isodow(date_day) >= 6 AS is_weekend,
       date_trunc('month', date_day)::DATE AS month_start FROM days"""
DAILY_BOOKINGS_CALENDAR = f"""WITH {LATEST_BOOKINGS_CTE}, {CALENDAR_CTE},
daily AS (SELECT booking_date::DATE AS date_day, count(*) AS bookings, count_if({CANCELLED}) AS cancelled
          FROM latest_bookings WHERE booking_date IS NOT NULL GROUP BY 1)
SELECT d.date_day, isodow(d.date_day)::INTEGER AS day_of_week, coalesce(bookings, 0) AS bookings,
       coalesce(cancelled, 0) AS cancelled FROM days d LEFT JOIN daily USING (date_day)"""
_VOLUME = """SELECT '{entity}' AS entity, created_at, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys,
  count(DISTINCT CASE WHEN first_at = created_at THEN {key} END) AS new_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE d.created_at = x.created_at) AS exact_repeats
FROM (SELECT *, min(created_at) OVER (PARTITION BY {key}) AS first_at FROM {table}) x GROUP BY created_at"""
LOAD_VOLUME_PER_RUN = f"""WITH v AS (
  {_VOLUME.format(entity='hosts', key='host_id', table='host_records')}
  UNION ALL {_VOLUME.format(entity='listings', key='listing_id', table='listing_records')}
  UNION ALL {_VOLUME.format(entity='bookings', key='booking_id', table='booking_records')}),
grid AS (SELECT run_id, load_ts, unnest(['hosts', 'listings', 'bookings']) AS entity FROM load_runs)
SELECT g.run_id, g.entity, coalesce(rows, 0) AS rows, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(new_keys, 0) AS new_keys, coalesce(distinct_keys, 0) - coalesce(new_keys, 0) AS redelivered_keys,
       coalesce(exact_repeats, 0) AS exact_repeats
FROM grid g LEFT JOIN v ON v.entity = g.entity AND v.created_at = g.load_ts"""
BOOKINGS_CURRENT_ENRICHED = f"""WITH {LATEST_BOOKINGS_CTE}, {LATEST_LISTINGS_CTE}, {LATEST_HOSTS_CTE}
SELECT b.booking_id, (b.nights_booked * b.booking_amount + b.service_fee + b.cleaning_fee) AS total_booking_amount,
       l.listing_id, l.price_per_night, h.host_id, h.response_rate
FROM latest_bookings b LEFT JOIN latest_listings l ON l.listing_id = b.listing_id
LEFT JOIN latest_hosts h ON h.host_id = l.host_id"""
PRICE_CHANGE_HISTORY = f"""WITH {LISTING_VERSIONS_CTE},
v AS (SELECT listing_id, created_at, price_per_night,
        lag(price_per_night) OVER (PARTITION BY listing_id ORDER BY created_at) AS prev,
        row_number() OVER (PARTITION BY listing_id ORDER BY created_at) AS n FROM listing_versions)
SELECT listing_id, count(*) AS versions, count_if(n > 1 AND price_per_night IS DISTINCT FROM prev) AS price_changes,
       arg_min_null(price_per_night, created_at) AS first_price, arg_max_null(price_per_night, created_at) AS current_price
FROM v GROUP BY listing_id HAVING count(*) >= 2"""
SUPERHOST_TRANSITIONS = f"""WITH {HOST_VERSIONS_CTE},
v AS (SELECT created_at, is_superhost, lag(is_superhost) OVER (PARTITION BY host_id ORDER BY created_at) AS prev FROM host_versions)
SELECT created_at AS load_ts, count_if(prev = false AND is_superhost = true) AS gained,
       count_if(prev = true AND is_superhost = false) AS lost
FROM v GROUP BY created_at HAVING gained > 0 OR lost > 0"""
CANCELLATIONS_AFTER_CONFIRMATION = f"""WITH {BOOKING_VERSIONS_CTE},
v AS (SELECT booking_id, created_at, booking_status,
        lag(booking_status) OVER (PARTITION BY booking_id ORDER BY created_at) AS prev_status,
        lag(created_at) OVER (PARTITION BY booking_id ORDER BY created_at) AS prev_from FROM booking_versions)
SELECT booking_id, prev_from AS confirmed_from, created_at AS cancelled_at FROM v
WHERE coalesce(lower(trim(prev_status)) = 'confirmed', false) AND {CANCELLED}"""
FACT_DRIFT_VS_CURRENT = f"""WITH {FACT_CTE}, {LATEST_LISTINGS_CTE}
SELECT f.booking_id, f.listing_id, f.price_per_night AS fact_price, l.price_per_night AS current_price
FROM fact f LEFT JOIN latest_listings l ON l.listing_id = f.listing_id
WHERE f.listing_id IS NOT NULL AND f.price_per_night IS DISTINCT FROM l.price_per_night"""
BOOKINGS_AS_OF = f"""WITH b AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC, {VERSION_ORDER['booking']}) rn
  FROM booking_records WHERE created_at <= {RUN_36}) WHERE rn = 1),
l AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY created_at DESC, {VERSION_ORDER['listing']}) rn
  FROM listing_records WHERE created_at <= {RUN_36}) WHERE rn = 1),
h AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY created_at DESC, {VERSION_ORDER['host']}) rn
  FROM host_records WHERE created_at <= {RUN_36}) WHERE rn = 1)
SELECT b.booking_id, (b.nights_booked * b.booking_amount + b.service_fee + b.cleaning_fee) AS total_booking_amount,
       b.booking_status, l.listing_id, l.price_per_night, CASE WHEN l.listing_id IS NULL THEN NULL ELSE {PRICE_TAG.format(c='l.price_per_night')} END AS price_per_night_tag,
       l.city, h.host_id, h.is_superhost, CASE WHEN h.host_id IS NULL THEN NULL ELSE {RATE_QUALITY.format(c='h.response_rate')} END AS response_rate_quality
FROM b LEFT JOIN l ON l.listing_id = b.listing_id LEFT JOIN h ON h.host_id = l.host_id"""

# ------------------------------------------------------------------ landing
FILE_PATTERN_SELECT = r"""SELECT file_path,
  CASE WHEN regexp_full_match(file_path, '.*hosts.*\.csv') THEN 'hosts'
       WHEN regexp_full_match(file_path, '.*listings.*\.csv') THEN 'listings'
       WHEN regexp_full_match(file_path, '.*bookings.*\.csv') THEN 'bookings' END AS entity,
  regexp_full_match(file_path, 'landing/hosts/.*hosts(_.*)?\.csv')
   OR regexp_full_match(file_path, 'landing/listings/.*listings(_.*)?\.csv')
   OR regexp_full_match(file_path, 'landing/bookings/.*bookings(_.*)?\.csv') AS batch_selected,
  entity IS NOT NULL AS stream_selected, count(*) AS lines
FROM landing_lines GROUP BY file_path"""
LANDING_MANIFEST = r"""WITH runs AS (SELECT run_id, load_ts, lag(load_ts) OVER (ORDER BY run_id) AS prev_ts FROM load_runs),
files AS (SELECT file_path, min(landed_at) AS landed_at, count(*) - 1 AS data_lines,
  CASE WHEN regexp_full_match(file_path, 'landing/hosts/.*hosts(_.*)?\.csv') THEN 'hosts'
       WHEN regexp_full_match(file_path, 'landing/listings/.*listings(_.*)?\.csv') THEN 'listings'
       WHEN regexp_full_match(file_path, 'landing/bookings/.*bookings(_.*)?\.csv') THEN 'bookings' END AS entity
  FROM landing_lines GROUP BY file_path),
grid AS (SELECT run_id, load_ts, prev_ts, unnest(['hosts', 'listings', 'bookings']) AS entity FROM runs)
SELECT g.run_id, g.entity, count(f.file_path) AS file_count, coalesce(sum(f.data_lines), 0)::BIGINT AS data_lines,
       count(f.file_path) > 0 AS ready
FROM grid g LEFT JOIN files f ON f.entity = g.entity AND f.landed_at <= g.load_ts AND (g.prev_ts IS NULL OR f.landed_at > g.prev_ts)
GROUP BY g.run_id, g.entity"""

# Gross amount and live (not cancelled) bookings after each run: the latest row of every
# booking delivered at or before that run's load time, summed.
BOOKED_AMOUNT_BY_RUN = f"""WITH {BOOKING_VERSIONS_CTE}
SELECT r.run_id, r.load_ts,
       count_if(NOT {CANCELLED.replace('booking_status', 'v.booking_status')})::BIGINT AS live_bookings,
       coalesce(sum(CASE WHEN NOT {CANCELLED.replace('booking_status', 'v.booking_status')}
                         THEN coalesce(v.nights_booked * v.booking_amount + v.service_fee + v.cleaning_fee, 0) ELSE 0 END), 0)::BIGINT AS gross_amount
FROM load_runs r LEFT JOIN booking_versions v
  ON v.created_at <= r.load_ts AND (v.next_from IS NULL OR r.load_ts < v.next_from)
GROUP BY r.run_id, r.load_ts"""

RUN_48 = "(SELECT load_ts FROM load_runs WHERE run_id = 48)"
UNTIL_RUN_48 = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE created_at <= {RUN_48})" for t in ("host_records", "listing_records", "booking_records")
)
NEXT_DAY_MART_CHANGES = f"""WITH yesterday AS (WITH {UNTIL_RUN_48}, {MART_CTE} SELECT * FROM mart), today AS ({OBT_MART})
SELECT CASE WHEN y.booking_id IS NULL THEN 'added' ELSE 'changed' END AS change, t.*
FROM (SELECT * FROM today EXCEPT ALL SELECT * FROM yesterday) t LEFT JOIN yesterday y ON y.booking_id = t.booking_id"""
FAULTY_RUN = "(SELECT max_by(load_ts, run_id) FROM load_runs WHERE run_id <= 36 AND had_files)"
WITHOUT_FAULTY_RUN = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE created_at <> {FAULTY_RUN})" for t in ("host_records", "listing_records", "booking_records")
)
WITHDRAW_FAULTY_RUN = f"""WITH corrected AS (WITH {WITHOUT_FAULTY_RUN}, {MART_CTE} SELECT * FROM mart), stored AS ({OBT_MART})
SELECT CASE WHEN c.booking_id IS NULL THEN 'removed' ELSE 'changed' END AS change, s.booking_id, c.* EXCLUDE (booking_id)
FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM corrected) s LEFT JOIN corrected c ON c.booking_id = s.booking_id"""
SNAPSHOT_AS_OF_RANGE = f"""WITH {LISTING_VERSIONS_CTE}
SELECT * EXCLUDE (next_from), {PRICE_TAG.format(c='price_per_night')} AS price_per_night_tag, created_at AS valid_from,
       coalesce(next_from, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM listing_versions
WHERE created_at < {RUN_48} AND (next_from IS NULL OR next_from > (SELECT load_ts FROM load_runs WHERE run_id = 24))"""
LATE_LISTING_REPAIR = f"""WITH {FACT_CTE}, {LATEST_HOSTS_CTE}, {LATEST_LISTINGS_CTE}
SELECT f.booking_id, f.total_booking_amount, f.created_at, l.listing_id, l.price_per_night, h.host_id, h.response_rate,
       (SELECT min(r.created_at) FROM listing_records r WHERE r.listing_id = l.listing_id) AS listing_arrived_at
FROM fact f JOIN latest_listings l ON l.listing_id = f.requested_listing_id LEFT JOIN latest_hosts h ON h.host_id = l.host_id
WHERE f.listing_id IS NULL"""

# ------------------------------------------------------------------ hosts over the whole archive
DELIVERIES_CTE = """deliveries AS (
  SELECT listing_id, host_id, created_at FROM listing_archive WHERE host_id IS NOT NULL
  UNION ALL SELECT listing_id, host_id, created_at FROM listing_records WHERE host_id IS NOT NULL)"""
HOST_COHORT_RETENTION = f"""WITH {DELIVERIES_CTE},
active AS (SELECT DISTINCT host_id, date_trunc('month', created_at)::DATE AS month FROM deliveries),
cohorts AS (SELECT host_id, min(month) AS cohort_month FROM active GROUP BY host_id),
sizes AS (SELECT cohort_month, count(*) AS hosts FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, hosts, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM active)) + 1)) AS months_later
  FROM sizes)
SELECT g.cohort_month, g.months_later, g.hosts, count(a.host_id) AS active_hosts, count(a.host_id) / g.hosts AS retention
FROM grid g JOIN cohorts c USING (cohort_month)
LEFT JOIN active a ON a.host_id = c.host_id AND date_diff('month', g.cohort_month, a.month) = g.months_later
GROUP BY g.cohort_month, g.months_later, g.hosts"""
HOST_EARNINGS_STATEMENT = f"""WITH {DELIVERIES_CTE}, {LATEST_BOOKINGS_CTE},
owned AS (
  SELECT *, {TOTAL} AS total_booking_amount, {CANCELLED} AS is_cancelled,
    coalesce(
      (SELECT d.host_id FROM deliveries d WHERE d.listing_id = b.listing_id AND d.created_at <= b.booking_date
       ORDER BY d.created_at DESC, d.host_id DESC LIMIT 1),
      (SELECT d.host_id FROM deliveries d WHERE d.listing_id = b.listing_id ORDER BY d.created_at, d.host_id DESC LIMIT 1)) AS owner,
    (SELECT d.host_id FROM deliveries d WHERE d.listing_id = b.listing_id
     ORDER BY d.created_at DESC, d.host_id DESC LIMIT 1) AS last_owner
  FROM latest_bookings b WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL)
SELECT owner AS host_id, date_trunc('month', booking_date)::DATE AS month, count(*) AS bookings,
       count(*) FILTER (is_cancelled) AS cancelled,
       coalesce(sum(total_booking_amount) FILTER (NOT is_cancelled), 0)::BIGINT AS gross_amount,
       count(*) FILTER (owner <> last_owner) AS transferred
FROM owned WHERE owner IS NOT NULL GROUP BY ALL"""
