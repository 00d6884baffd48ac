"""Validation of feed records and pages, and constraint checks of stored tables.

Rules come from the table definitions: required fields, JSON types, UUID form and the
enumerations. Each record gets a sorted list of rule codes:

``missing:<f>``  required field absent or null;   ``type:<f>``  wrong JSON type;
``uuid:<f>``     not 8-4-4-4-12 hex;              ``enum:<f>``  value outside its list;
``extra:<name>`` property not in the feed's schema.

A record with only ``extra:*`` or ``missing:associated_trip`` codes is kept (unknown
properties are stripped); any other code removes it. A page fails whole when its body is not
JSON, its version is not the expected one, or its data lacks the feed's key; its records are
then neither kept nor removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.schemas import (
    EVENT_TYPE_REASONS,
    EVENT_TYPES,
    FEED_VERSION,
    FLEET_COLUMNS,
    PROPULSION_TYPES,
    UUID_PATTERN,
    UUID_PATTERN_ANY_CASE,
    VEHICLE_TYPES,
)
from fleetspark.sources.feeds import version_at_least, version_key
from fleetspark.sources.pages import FIELD_KINDS, kind_ok, page_records, parse_pages, present, with_page_verdict

REQUIRED = {
    "status_changes": [*FLEET_COLUMNS, "event_type", "event_type_reason", "event_time", "event_location"],
    "trips": [*FLEET_COLUMNS, "trip_id", "trip_duration", "trip_distance", "route", "accuracy", "start_time", "end_time"],
    "vehicles": [*FLEET_COLUMNS, "last_event_time", "last_event_type", "last_event_type_reason", "last_event_location"],
}
REQUIRED["events"] = REQUIRED["status_changes"]
UUID_FIELDS = ["provider_id", "device_id", "trip_id", "associated_trip"]
ENUMS = {
    "vehicle_type": VEHICLE_TYPES,
    "event_type": EVENT_TYPES,
    "event_type_reason": EVENT_TYPE_REASONS,
    "last_event_type": EVENT_TYPES,
    "last_event_type_reason": EVENT_TYPE_REASONS,
}
TRIP_REASONS = ["user_pick_up", "user_drop_off"]
TOLERATED = ["missing:associated_trip"]


def _feed_codes(v: Column, feed: str) -> Column:
    """Rule codes for one feed's record (without extras), as an array with nulls."""
    kinds = FIELD_KINDS[feed]
    codes = []
    for field, kind in kinds.items():
        x = F.variant_get(v, f"$.{field}", "variant")
        has = present(v, field)
        if field in REQUIRED[feed]:
            codes.append(F.when(~has, F.lit(f"missing:{field}")))
        codes.append(F.when(has & ~kind_ok(F.schema_of_variant(x), kind), F.lit(f"type:{field}")))
        text = F.variant_get(x, "$", "string")
        if field in UUID_FIELDS and kind == "str":
            bad = has & kind_ok(F.schema_of_variant(x), "str") & ~text.rlike(UUID_PATTERN_ANY_CASE)
            codes.append(F.when(bad, F.lit(f"uuid:{field}")))
        if field in ENUMS:
            bad = has & kind_ok(F.schema_of_variant(x), "str") & ~text.isin(ENUMS[field])
            codes.append(F.when(bad, F.lit(f"enum:{field}")))
        if field == "propulsion_type":
            arr = F.variant_get(x, "$", "array<string>")
            bad = has & kind_ok(F.schema_of_variant(x), "arr") & F.exists(
                arr, lambda e: e.isNull() | ~e.isin(PROPULSION_TYPES)
            )
            codes.append(F.when(bad, F.lit("enum:propulsion_type")))
    if feed in ("status_changes", "events"):
        reason = F.variant_get(v, "$.event_type_reason", "string")
        codes.append(
            F.when(reason.isin(TRIP_REASONS) & ~present(v, "associated_trip"), F.lit("missing:associated_trip"))
        )
    return F.array(*codes)


def allowed_properties(feed: str) -> list[str]:
    """Properties a record of ``feed`` may carry: its table's columns without ``sequence_id``."""
    return list(FIELD_KINDS[feed])


def record_errors(records: DataFrame) -> DataFrame:
    """Adds ``errors``: sorted distinct rule codes of each raw ``record``.

    ``records`` needs ``feed`` and ``record``; a record that is not a JSON object gets
    ``type:record``.
    """
    v = F.try_parse_json(F.col("record"))
    df = records.withColumn("_rv", v)
    is_obj = F.coalesce(F.schema_of_variant(F.col("_rv")).startswith("OBJECT"), F.lit(False))
    keys = F.coalesce(F.json_object_keys("record"), F.array().cast("array<string>"))
    by_feed = None
    for feed in ("status_changes", "trips", "vehicles"):
        allowed = F.array(*[F.lit(k) for k in allowed_properties(feed)])
        extras = F.transform(F.array_except(keys, allowed), lambda k: F.concat(F.lit("extra:"), k))
        codes = F.concat(_feed_codes(F.col("_rv"), feed), extras)
        feeds = ["status_changes", "events"] if feed == "status_changes" else [feed]
        cond = F.col("feed").isin(feeds)
        by_feed = F.when(cond, codes) if by_feed is None else by_feed.when(cond, codes)
    codes = F.when(~is_obj, F.array(F.lit("type:record"))).otherwise(by_feed.otherwise(F.array().cast("array<string>")))
    return df.withColumn("errors", F.array_sort(F.array_distinct(F.array_compact(codes)))).drop("_rv")


def is_tolerated(code: Column) -> Column:
    """Extra properties, and what ``TOLERATED`` lists, don't remove a record."""
    return code.startswith("extra:") | code.isin(TOLERATED)


def is_removed(errors: Column) -> Column:
    """Any code other than a tolerated one removes a record."""
    return F.exists(errors, lambda c: ~is_tolerated(c))


def strip_unexpected(records: DataFrame) -> DataFrame:
    """Adds ``removed`` (sorted unknown top-level properties) and rewrites ``record`` without them."""
    by_feed = None
    removed = None
    for feed in ("status_changes", "trips", "vehicles"):
        allowed = [F.lit(k) for k in allowed_properties(feed)]
        feeds = ["status_changes", "events"] if feed == "status_changes" else [feed]
        cond = F.col("feed").isin(feeds)
        keys = F.coalesce(F.json_object_keys("record"), F.array().cast("array<string>"))
        gone = F.array_sort(F.array_except(keys, F.array(*allowed)))
        kept = F.to_json(F.map_filter(F.from_json("record", "map<string,variant>"), lambda k, _v: k.isin(*[a for a in allowed])))
        text = F.when(F.size(gone) > 0, kept).otherwise(F.col("record"))
        by_feed = F.when(cond, text) if by_feed is None else by_feed.when(cond, text)
        removed = F.when(cond, gone) if removed is None else removed.when(cond, gone)
    return records.withColumn("removed", removed.otherwise(F.array().cast("array<string>"))).withColumn(
        "record", by_feed.otherwise(F.col("record"))
    )


def feed_records(pages: DataFrame, expected_version: str = FEED_VERSION, or_later: bool = False) -> DataFrame:
    """Every record of every parsed page with page verdict, errors and outcome.

    ``outcome``: 'page_failed' when its page failed, else 'removed' or 'kept'.
    """
    pp = with_page_verdict(parse_pages(pages), expected_version, or_later)
    recs = record_errors(page_records(pp))
    outcome = F.when(~F.col("page_ok"), F.lit("page_failed")).when(is_removed(F.col("errors")), F.lit("removed")).otherwise(
        F.lit("kept")
    )
    return recs.withColumn("outcome", outcome)


def kept_records(pages: DataFrame, feed: str, expected_version: str = FEED_VERSION) -> DataFrame:
    """Kept records of one feed, stripped of unknown properties, still raw JSON text."""
    feeds = ["status_changes", "events"] if feed == "status_changes" else [feed]
    recs = feed_records(pages.filter(F.col("feed").isin(feeds)), expected_version)
    return strip_unexpected(recs.filter(F.col("outcome") == "kept"))


def kept_vehicles(pages: DataFrame, least_version: str = "0.4.1") -> DataFrame:
    """Kept records of vehicle pages of ``least_version`` or later, as raw JSON text.

    ``last_updated`` and ``ttl`` of a page apply to all its records, so a page without whole
    numbers there fails like one without its records.
    """
    pp = parse_pages(pages.filter(F.col("feed") == "vehicles"))
    recent = version_at_least(F.col("version"), least_version)
    whole = F.col("page_last_updated").isNotNull() & F.col("page_ttl").isNotNull()
    recs = record_errors(page_records(pp.filter(recent & whole & (F.col("data_key") == F.col("feed")))))
    return recs.filter(~is_removed(F.col("errors")))


def check_versions(pages: DataFrame, expected: str = FEED_VERSION) -> DataFrame:
    """Per (provider_id, feed): sorted distinct versions and whether they mix or differ.

    Versions compare as integer lists (0.10.0 after 0.9.0); a body without one counts as ''.
    """
    pp = parse_pages(pages).filter(F.col("parsed"))
    g = pp.groupBy("provider_id", "feed").agg(F.collect_set("version").alias("_vs"))
    ordered = F.transform(
        F.array_sort(F.transform("_vs", lambda v: F.struct(version_key(v).alias("k"), v.alias("v")))),
        lambda s: s["v"],
    )
    return g.select(
        "provider_id",
        "feed",
        ordered.alias("versions"),
        (F.size("_vs") > 1).alias("mixed"),
        F.exists("_vs", lambda v: v != F.lit(expected)).alias("unexpected"),
    )


def validation_report(pages: DataFrame, expected_version: str = FEED_VERSION) -> DataFrame:
    """Per (provider_id, feed): records seen, passed and removed, failed pages, verdict.

    ``seen`` counts records of every page, failed ones included; ``passed`` and ``removed`` only
    surviving pages. An empty page counts as failed. ``tolerated`` counts the tolerated errors of
    all records in surviving pages, so that forgiven problems are reported too.
    """
    pp = with_page_verdict(parse_pages(pages), expected_version)
    page_level = pp.select(
        "page_id",
        "provider_id",
        "feed",
        (~F.col("page_ok") | (F.coalesce(F.size("records"), F.lit(0)) == 0)).alias("_failed"),
    )
    recs = feed_records(pages, expected_version)
    rec_level = recs.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_seen"),
        F.count_if(F.col("outcome") == "kept").alias("_passed"),
        F.count_if(F.col("outcome") == "removed").alias("_removed"),
        F.sum(F.when(F.col("page_ok"), F.size(F.filter("errors", is_tolerated))).otherwise(0)).alias("_tolerated"),
    )
    joined = page_level.join(rec_level, "page_id", "left").fillna(0, subset=["_seen", "_passed", "_removed", "_tolerated"])
    return joined.groupBy("provider_id", "feed").agg(
        F.sum("_seen").cast("long").alias("seen"),
        F.sum("_passed").cast("long").alias("passed"),
        F.sum("_removed").cast("long").alias("removed"),
        F.count_if("_failed").cast("long").alias("failed_pages"),
        F.sum("_tolerated").cast("long").alias("tolerated"),
    ).withColumn("ok", (F.col("failed_pages") == 0) & (F.col("removed") == 0))


CONSTRAINT_NOT_NULL = [
    "provider_id",
    "provider_name",
    "device_id",
    "vehicle_id",
    "vehicle_type",
    "propulsion_type",
    "event_type",
    "event_type_reason",
    "event_time",
    "event_location",
    "sequence_id",
]


def check_constraints(status_changes: DataFrame) -> DataFrame:
    """Rows of stored status changes breaking NOT NULL, enum, UUID or key rules.

    One row per violating (sequence_id, rule). The key rule flags every row whose
    (provider_id, lower-cased device_id, event_type, event_type_reason, event_time) occurs more
    than once; it is a count per key, which combines map-side even for a very common key.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in CONSTRAINT_NOT_NULL]
    for c, values in (("vehicle_type", VEHICLE_TYPES), ("event_type", EVENT_TYPES), ("event_type_reason", EVENT_TYPE_REASONS)):
        rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), F.lit(f"enum:{c}")))
    rules.append(
        F.when(
            F.exists(F.coalesce("propulsion_type", F.array().cast("array<string>")), lambda e: e.isNull() | ~e.isin(PROPULSION_TYPES)),
            F.lit("enum:propulsion_type"),
        )
    )
    for c in ("provider_id", "device_id", "associated_trip"):
        rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).rlike(UUID_PATTERN), F.lit(f"uuid:{c}")))
    row_rules = status_changes.select("sequence_id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))

    key = [F.col("provider_id"), F.lower("device_id").alias("device_key"), "event_type", "event_type_reason", "event_time"]
    keyed = status_changes.select("sequence_id", *key)
    knames = ["provider_id", "device_key", "event_type", "event_type_reason", "event_time"]
    dup_keys = keyed.groupBy(*knames).count().filter(F.col("count") > 1).drop("count")
    dup_rows = keyed.join(dup_keys, [keyed[k].eqNullSafe(dup_keys[k]) for k in knames], "left_semi").select(
        "sequence_id", F.lit("key").alias("rule")
    )
    return row_rules.unionByName(dup_rows).distinct()
