"""Derived columns of the silver layer and shared business rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM without Python round trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End of an open history version: validity intervals are [valid_from, valid_to).
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
# High-water mark used when an incremental target exists but is empty.
DEFAULT_FLOOR = dt.datetime(1900, 1, 1, 0, 0, 0)

# Price bands: below 100 is low, below 200 medium, anything else (NULL too) high.
PRICE_LOW_BELOW = 100
PRICE_MEDIUM_BELOW = 200
# Response-rate quality: above 95 Excellent, above 80 Good, above 60 Fair, else Poor.
RATE_EXCELLENT_ABOVE = 95
RATE_GOOD_ABOVE = 80
RATE_FAIR_ABOVE = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_tag(price: Column | str) -> Column:
    """Nightly price band; NULL falls through to ``high``."""
    p = _col(price)
    return (
        F.when(p < PRICE_LOW_BELOW, F.lit("low"))
        .when(p < PRICE_MEDIUM_BELOW, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def response_rate_quality(rate: Column | str) -> Column:
    """Host responsiveness band; NULL falls through to ``Poor``."""
    r = _col(rate)
    return (
        F.when(r > RATE_EXCELLENT_ABOVE, F.lit("Excellent"))
        .when(r > RATE_GOOD_ABOVE, F.lit("Good"))
        .when(r > RATE_FAIR_ABOVE, F.lit("Fair"))
        .otherwise(F.lit("Poor"))
    )


def total_booking_amount(
    nights: Column | str = "nights_booked",
    amount: Column | str = "booking_amount",
    service_fee: Column | str = "service_fee",
    cleaning_fee: Column | str = "cleaning_fee",
) -> Column:
    """Nights times the per-night amount plus both fees; NULL if any input is NULL."""
    return _col(nights) * _col(amount) + _col(service_fee) + _col(cleaning_fee)


def normalized_status(status: Column | str = "booking_status") -> Column:
    """Booking status trimmed and lower-cased, for comparisons across spellings."""
    return F.lower(F.trim(_col(status)))


def is_cancelled(status: Column | str = "booking_status") -> Column:
    """True when the status reads ``cancelled`` after trimming and lower-casing; NULL is not."""
    return F.coalesce(normalized_status(status) == F.lit("cancelled"), F.lit(False))


def is_confirmed(status: Column | str = "booking_status") -> Column:
    return F.coalesce(normalized_status(status) == F.lit("confirmed"), F.lit(False))


def open_end() -> Column:
    """The open-ended ``valid_to`` of a current version, 9999-12-31 00:00:00."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; compared with stored columns it reaches the Parquet scan."""
    return F.lit(value).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def iso_day_of_week(d: Column | str) -> Column:
    """Day of week with Monday 1 through Sunday 7."""
    return ((F.dayofweek(_col(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def clean_text(c: Column | str) -> Column:
    """Trim outer white space (spaces, tabs, CR, LF), collapse inner runs of spaces, empty to NULL.

    Case and accents are left as delivered.  Cleaning twice equals cleaning once.
    """
    stripped = F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    collapsed = F.regexp_replace(stripped, r" {2,}", " ")
    return F.when(collapsed == F.lit(""), F.lit(None).cast("string")).otherwise(collapsed)


def key_text(c: Column | str) -> Column:
    """A key as text; integers in plain decimal."""
    return _col(c).cast("string")


def version_id(key: Column | str, valid_from: Column | str) -> Column:
    """Stable text id of one history version: MD5 of the key and its start time."""
    return F.md5(
        F.concat_ws(
            "|",
            key_text(key),
            F.date_format(_col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        )
    )
