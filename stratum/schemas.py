"""Fixed schemas of the three raw logs and of the layers derived from them.

Raw schemas are explicit and never inferred; CSV fields bind to them by
position.  ``created_at`` is the load time stamped by the run that delivered a
row, and drives every incremental filter and every history version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_HOSTS = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_since", T.DateType()),
        T.StructField("is_superhost", T.BooleanType()),
        T.StructField("response_rate", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("accommodates", T.LongType()),
        T.StructField("bedrooms", T.LongType()),
        T.StructField("bathrooms", T.LongType()),
        T.StructField("price_per_night", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("booking_date", T.TimestampNTZType()),
        T.StructField("nights_booked", T.LongType()),
        T.StructField("booking_amount", T.LongType()),
        T.StructField("cleaning_fee", T.LongType()),
        T.StructField("service_fee", T.LongType()),
        T.StructField("booking_status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LOAD_TIME = "created_at"


@dataclass(frozen=True)
class Entity:
    """One delivered entity: its name, raw table, key and raw schema."""

    name: str
    raw_table: str
    key: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def file_columns(self) -> list[str]:
        """Columns a landing file carries by position, before the sender's own created_at."""
        return [c for c in self.columns if c != LOAD_TIME]


HOSTS = Entity("hosts", "host_records", "host_id", RAW_HOSTS)
LISTINGS = Entity("listings", "listing_records", "listing_id", RAW_LISTINGS)
BOOKINGS = Entity("bookings", "booking_records", "booking_id", RAW_BOOKINGS)
ENTITIES = (HOSTS, LISTINGS, BOOKINGS)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}
