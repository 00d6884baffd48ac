"""Table schemas, enumerations, keys and default update columns.

Nothing is inferred: every JSON parse and every empty table uses one of these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Enumerations in declaration order, which is also their sort order in reports.
VEHICLE_TYPES = ["bicycle", "scooter", "moped", "car"]
PROPULSION_TYPES = ["human", "electric_assist", "electric", "combustion"]
EVENT_TYPES = ["available", "reserved", "unavailable", "removed"]
EVENT_TYPE_REASONS = [
    "service_start",
    "maintenance_drop_off",
    "rebalance_drop_off",
    "user_drop_off",
    "user_pick_up",
    "maintenance",
    "low_battery",
    "service_end",
    "rebalance_pick_up",
    "maintenance_pick_up",
]

# Lower-case 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Same form, either case (feeds may send upper case hex).
UUID_PATTERN_ANY_CASE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

FEED_VERSION = "0.3.2"
CITY_TZ = "America/Los_Angeles"
# Epoch values at or above this are milliseconds, below it seconds.
EPOCH_MILLIS_THRESHOLD = 100_000_000_000

FLEET_FIELDS = [
    T.StructField("provider_id", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("propulsion_type", T.ArrayType(T.StringType())),
]
FLEET_COLUMNS = [f.name for f in FLEET_FIELDS]

STATUS_CHANGES = T.StructType(
    FLEET_FIELDS
    + [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_type_reason", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("publication_time", T.TimestampType()),
        T.StructField("event_location", T.StringType()),
        T.StructField("battery_pct", T.DoubleType()),
        T.StructField("associated_trip", T.StringType()),
        T.StructField("associated_ticket", T.StringType()),
        T.StructField("sequence_id", T.LongType()),
    ]
)

LEGACY_STATUS_CHANGES = T.StructType(
    FLEET_FIELDS
    + [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_type_reason", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_location", T.StringType()),
        T.StructField("battery_pct", T.DoubleType()),
        T.StructField("associated_trips", T.ArrayType(T.StringType())),
        T.StructField("sequence_id", T.LongType()),
    ]
)

TRIPS = T.StructType(
    FLEET_FIELDS
    + [
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("trip_distance", T.IntegerType()),
        T.StructField("route", T.StringType()),
        T.StructField("accuracy", T.IntegerType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("parking_verification_url", T.StringType()),
        T.StructField("standard_cost", T.IntegerType()),
        T.StructField("actual_cost", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("publication_time", T.TimestampType()),
        T.StructField("sequence_id", T.LongType()),
    ]
)

VEHICLES = T.StructType(
    FLEET_FIELDS
    + [
        T.StructField("last_event_time", T.TimestampType()),
        T.StructField("last_event_type", T.StringType()),
        T.StructField("last_event_type_reason", T.StringType()),
        T.StructField("last_event_location", T.StringType()),
        T.StructField("current_location", T.StringType()),
        T.StructField("battery_pct", T.DoubleType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("sequence_id", T.LongType()),
    ]
)

AVAILABILITY_COUNTS = T.StructType(
    [
        T.StructField("provider_name", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("avg_availability", T.DoubleType()),
        T.StructField("cutoff", T.IntegerType()),
    ]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Natural keys.
STATUS_CHANGE_KEY = ["provider_id", "device_id", "event_type", "event_type_reason", "event_time"]
TRIP_KEY = ["provider_id", "trip_id"]
VEHICLE_KEY = ["provider_id", "device_id", "last_updated"]
AVAILABILITY_KEY = ["provider_name", "vehicle_type", "start_time", "end_time", "cutoff"]

# Columns an upsert overwrites on a key conflict, per feed, for feeds before version 0.4.0; later
# ones also overwrite associated_ticket and currency. The rest keep the stored value.
STATUS_CHANGE_UPDATES = [
    "event_type",
    "event_type_reason",
    "event_location",
    "battery_pct",
    "associated_trip",
    "sequence_id",
]
TRIP_UPDATES = [
    "trip_duration",
    "trip_distance",
    "route",
    "accuracy",
    "start_time",
    "end_time",
    "parking_verification_url",
    "standard_cost",
    "actual_cost",
    "sequence_id",
]
VEHICLE_UPDATES = [
    "last_event_time",
    "last_event_type",
    "last_event_type_reason",
    "last_event_location",
    "current_location",
    "battery_pct",
    "ttl",
    "sequence_id",
]

# GeoJSON shapes as stored in text columns.
POINT_FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("timestamp", T.LongType())])),
        T.StructField(
            "geometry",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)
FEATURE_COLLECTION_RAW = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
POLYGON = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    ]
)
