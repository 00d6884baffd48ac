"""Ingest jobs: parse, validate, deduplicate and load feed pages into the stored tables.

Each job takes ``(spark, folder)``; jobs that store results write them as new snapshots
under a work folder inside the shared checkpoint folder (or ``warehouse`` when given).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import load, routes, validate
from fleetspark.plans.context import FleetTables
from fleetspark.plans.loads import checked_records, rejected_pages, status_change_rows, trip_rows
from fleetspark.schemas import FEED_VERSION, STATUS_CHANGE_KEY, STATUS_CHANGE_UPDATES, TRIP_KEY, TRIP_UPDATES, VEHICLE_KEY, VEHICLE_UPDATES
from fleetspark.session import work_dir
from fleetspark.sources.snapshots import write_snapshot
from fleetspark.sources import feeds, pages, snapshots
from fleetspark.sources.pages import render_page, typed_records

PERIOD_START = "2025-02-01T00:00:00"
PERIOD_END = "2025-04-01T00:00:00"
BACKFILL_SECONDS = 86_400

# Columns of an incoming status change (everything but the load-order id).
_BATCH_ORDER = ["page_id", "position"]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return FleetTables(spark, folder).table("feed_pages")


def status_change_batch(feed_pages: DataFrame, expected_version: str = FEED_VERSION) -> DataFrame:
    """Kept status-change records, typed, one per key: the largest (page_id, position) wins."""
    return status_change_rows(checked_records(feed_pages.filter(F.col("feed").isin("status_changes", "events")), expected_version))


def parse_status_change_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Status-change feed pages as typed rows, one per record."""
    return pages.parse_status_changes(_pages(spark, folder)).select(
        "page_id", "position", "provider_id", "device_id", "vehicle_type", "event_type", "event_type_reason",
        "event_time", "battery_pct", "associated_trip",
    )


def parse_trip_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Trip feed pages as typed rows; currency defaults to USD."""
    return pages.parse_trips(_pages(spark, folder)).select(
        "page_id", "position", "provider_id", "trip_id", "trip_duration", "trip_distance", "start_time", "end_time",
        "actual_cost", "currency",
    )


def parse_vehicle_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle feed pages as typed snapshots with the page's last_updated and ttl."""
    return pages.parse_vehicles(_pages(spark, folder)).drop("fetched_at", "url", "parsed", "version", "data_keys", "next_url", "page_provider_id", "feed")


def record_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Schema rule codes of every record of every parsable page."""
    recs = pages.page_records(pages.parse_pages(_pages(spark, folder)))
    return validate.record_errors(recs).select("page_id", "position", "errors")


def strip_unexpected_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Records without their unknown properties, and the names removed."""
    recs = pages.page_records(pages.parse_pages(_pages(spark, folder)))
    return validate.strip_unexpected(recs).select("page_id", "position", "removed", "record")


def split_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a parsable page sorted into kept, removed or page_failed."""
    return validate.feed_records(_pages(spark, folder)).select("page_id", "position", "outcome", "page_ok")


def check_feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Operators whose pages mix versions or differ from the expected one."""
    return validate.check_versions(_pages(spark, folder))


def validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per operator and feed: records seen, passed, removed, failed pages and verdict."""
    return validate.validation_report(_pages(spark, folder)).select(
        "provider_id", "feed", "seen", "passed", "removed", "failed_pages", "ok", "tolerated"
    )


def check_status_change_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status changes breaking NOT NULL, enum, UUID or key rules."""
    return validate.check_constraints(FleetTables(spark, folder).status_changes)


def split_pages(feed_pages: DataFrame, expected_version: str = FEED_VERSION) -> DataFrame:
    """Original, valid and rejected records of each parsable page as JSON pages.

    Records keep their order within a page; a failed page has only its original page.
    """
    recs = validate.strip_unexpected(validate.feed_records(feed_pages, expected_version))
    raw = pages.page_records(pages.parse_pages(feed_pages)).select("page_id", "position", F.col("record").alias("_raw"))
    recs = recs.join(raw, ["page_id", "position"])
    tagged = recs.select(
        "page_id",
        "version",
        "feed",
        "page_ok",
        F.explode(
            F.array(
                F.struct(F.lit("original").alias("kind"), F.col("position"), F.col("_raw").alias("rec"), F.lit(True).alias("use")),
                F.struct(F.lit("valid").alias("kind"), F.col("position"), F.col("record").alias("rec"), (F.col("outcome") == "kept").alias("use")),
                F.struct(F.lit("rejected").alias("kind"), F.col("position"), F.col("_raw").alias("rec"), (F.col("outcome") == "removed").alias("use")),
            )
        ).alias("k"),
    ).filter(F.col("k.use"))
    grouped = tagged.groupBy("page_id", "version", "feed", "page_ok", F.col("k.kind").alias("kind")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("k.position").alias("p"), F.col("k.rec").alias("r")))).alias("_recs")
    )
    parsed = pages.with_page_verdict(pages.parse_pages(feed_pages), expected_version).filter(F.col("parsed"))
    kinds = parsed.select(
        "page_id", "version", F.coalesce("data_key", "feed").alias("feed"), "page_ok",
        F.explode(F.when(F.col("page_ok"), F.array(F.lit("original"), F.lit("valid"), F.lit("rejected"))).otherwise(F.array(F.lit("original")))).alias("kind"),
    )
    out = kinds.join(grouped.drop("version", "feed", "page_ok"), ["page_id", "kind"], "left")
    texts = F.coalesce(F.transform("_recs", lambda x: x["r"]), F.array().cast("array<string>"))
    return out.select(
        "page_id",
        "kind",
        F.size(texts).cast("int").alias("records"),
        render_page(F.col("version"), F.col("feed"), texts).alias("body"),
    )


def archive_split_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write original, valid and rejected pages, one JSON text folder per kind; return them."""
    out = split_pages(_pages(spark, folder))
    target = out_dir or work_dir(spark, "archive")
    for kind in ("original", "valid", "rejected"):
        out.filter(F.col("kind") == kind).select("body").write.mode("errorifexists").text(f"{target}/{kind}")
    return out


def dedupe_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One stored status change per natural key, the largest sequence_id winning."""
    sc = FleetTables(spark, folder).status_changes
    return load.dedupe_records(sc).select(
        "provider_id", "device_id", "event_type", "event_type_reason", "event_time", "battery_pct", "sequence_id"
    )


def _with_new_ids(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return load.assign_sequence(batch, load.max_value(stored, "sequence_id"))


def insert_new_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored status changes plus page records of keys not stored yet: stored rows win."""
    t = FleetTables(spark, folder)
    stored = t.status_changes
    batch = status_change_batch(t.table("feed_pages"))
    stored_keys = stored.select(*load.key_columns(STATUS_CHANGE_KEY)).distinct()
    new = batch.join(stored_keys, STATUS_CHANGE_KEY, "left_anti")
    new = _with_new_ids(new, stored)
    out = stored.unionByName(new.select(*stored.columns))
    return out.select("provider_id", "device_id", "event_type", "event_type_reason", "event_time", "battery_pct", "vehicle_id", "sequence_id")


def merged_status_changes(stored: DataFrame, batch: DataFrame, updates: Sequence[str] = STATUS_CHANGE_UPDATES) -> DataFrame:
    """Stored status changes with a batch (one row per key) upserted, new ids for loaded rows."""
    return load.upsert(stored, _with_new_ids(batch, stored).select(*stored.columns), updates=updates)


def upsert_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Page records merged into stored status changes on the natural key, as a new snapshot.

    A stored event takes the record's ticket too, which a load of the older feed leaves alone.
    """
    t = FleetTables(spark, folder)
    merged = merged_status_changes(t.status_changes, status_change_batch(t.table("feed_pages")), [*STATUS_CHANGE_UPDATES, "associated_ticket"])
    out = spark.read.parquet(write_snapshot(merged, work_dir(spark, "status-changes")))
    return out.select("provider_id", "device_id", "event_type", "event_type_reason", "event_time", "battery_pct", "vehicle_id", "associated_trip")


def upsert_custom_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Page records merged with user update actions: larger battery, incoming trip if present."""
    t = FleetTables(spark, folder)
    stored = t.status_changes
    batch = _with_new_ids(status_change_batch(t.table("feed_pages")), stored)
    actions = {
        "battery_pct": "greatest(stored.battery_pct, excluded.battery_pct)",
        "associated_trip": "coalesce(excluded.associated_trip, stored.associated_trip)",
    }
    out = load.upsert_custom(stored, batch.select(*stored.columns), actions)
    return out.select("provider_id", "device_id", "event_type", "event_type_reason", "event_time", "battery_pct", "associated_trip")


def merged_trips(stored: DataFrame, batch: DataFrame, updates: Sequence[str] = TRIP_UPDATES, ids: set[str] = frozenset()) -> DataFrame:
    """Stored trips with a batch (one row per key) upserted; stored repeats reduce to the latest."""
    return load.upsert(stored, _with_new_ids(batch, stored).select(*stored.columns), key=TRIP_KEY, updates=updates, fold=ids)


def upsert_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records of the newer pages merged into stored trips, as a new snapshot.

    Provider and trip ids match, and are returned, in lower case. A stored trip takes the record's
    currency too, which a load of the older feed leaves alone.
    """
    t = FleetTables(spark, folder)
    records = checked_records(t.table("newer_feed_pages").filter(F.col("feed") == "trips"))
    merged = merged_trips(t.trips, trip_rows(records, {*TRIP_KEY}), [*TRIP_UPDATES, "currency"], {*TRIP_KEY})
    out = spark.read.parquet(write_snapshot(merged, work_dir(spark, "trips")))
    return out.select("provider_id", "trip_id", "trip_duration", "actual_cost", "standard_cost", "currency", "end_time")


def merged_vehicles(stored: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Stored vehicle snapshots with the pages' kept ones upserted; ids match in any case."""
    ids = {"provider_id", "device_id"}
    batch = pages.typed_vehicles(validate.kept_vehicles(feed_pages).select("page_id", "position", "record", "page_last_updated", "page_ttl"))
    batch = _with_new_ids(load.dedupe_records(batch, VEHICLE_KEY, _BATCH_ORDER, ids), stored)
    return load.upsert(stored, batch.select(*stored.columns), VEHICLE_KEY, VEHICLE_UPDATES, ids)


def upsert_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle snapshots of newer feed pages merged into the stored ones, as a new snapshot."""
    t = FleetTables(spark, folder)
    merged = merged_vehicles(t.table("vehicles"), t.table("newer_feed_pages"))
    return spark.read.parquet(write_snapshot(merged, work_dir(spark, "vehicles"))).select(
        "provider_id", "device_id", "last_updated", "vehicle_id", "last_event_time", "last_event_type",
        "last_event_type_reason", "last_event_location", "current_location", "battery_pct", "ttl", "sequence_id",
    )


def assign_sequence_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Load-order ids for every kept status-change record, continuing the stored table."""
    t = FleetTables(spark, folder)
    kept = validate.kept_records(t.table("feed_pages"), "status_changes").select("page_id", "position")
    return _with_new_ids(kept, t.status_changes).select("page_id", "position", "sequence_id")


def upgrade_legacy_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Older-shape status changes in the current shape, with the current ones."""
    t = FleetTables(spark, folder)
    out = load.upgrade_legacy(t.table("legacy_status_changes"), t.status_changes)
    return out.select(
        "provider_id", "device_id", "event_type", "event_type_reason", "event_time", "associated_trip",
        "publication_time", "associated_ticket", "sequence_id",
    )


def ingest_status_change_pages(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validate and upsert status-change pages into the stored table; write the new snapshot.

    Rejected records are archived as pages; the merged table is written as a new snapshot
    and read back.
    """
    t = FleetTables(spark, folder)
    wh = warehouse or work_dir(spark, "ingest-status-changes")
    records = checked_records(t.table("feed_pages").filter(F.col("feed") == "status_changes"))
    rejected_pages(records).select("body").write.mode("errorifexists").text(f"{wh}/rejected_pages")
    merged = merged_status_changes(t.status_changes, status_change_rows(records))
    path = snapshots.write_snapshot(merged, f"{wh}/status_changes")
    out = spark.read.parquet(path)
    return out.select("provider_id", "device_id", "event_type", "event_type_reason", "event_time", "battery_pct", "associated_trip", "event_location")


def ingest_trip_pages(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validate and upsert trip pages; rebuild route summaries of inserted or changed trips.

    The stored route summary is the one of the stored trips; only trips whose key the batch
    carries are recomputed, and both tables are written as new snapshots.
    """
    t = FleetTables(spark, folder)
    wh = warehouse or work_dir(spark, "ingest-trips")
    batch = trip_rows(checked_records(t.table("feed_pages").filter(F.col("feed") == "trips")))
    merged = merged_trips(t.trips, batch)
    trips_path = snapshots.write_snapshot(merged, f"{wh}/trips")
    merged = spark.read.parquet(trips_path)
    touched = batch.select(*TRIP_KEY)
    old_routes = routes.route_summary(t.trips, t.city, t.district)
    kept_routes = old_routes.join(touched, TRIP_KEY, "left_anti")
    new_routes = routes.route_summary(merged.join(touched, TRIP_KEY, "left_semi"), t.city, t.district, deduplicate=False)
    snapshots.write_snapshot(kept_routes.unionByName(new_routes), f"{wh}/routes")
    return merged.select("provider_id", "trip_id", "trip_duration", "trip_distance", "actual_cost", "start_time", "end_time")


def resolve_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Registry name and API version of every status change's operator."""
    t = FleetTables(spark, folder)
    out = feeds.resolve_providers(t.status_changes.select("sequence_id", "provider_id", "provider_name"), t.table("providers"))
    return out.select("sequence_id", "provider_id", "provider_name", "registry_name", "api_version", "name_differs")


def backfill_ranges(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, duration_seconds: int = BACKFILL_SECONDS
) -> DataFrame:
    """Half-overlapping request ranges, newest first, for every registered operator."""
    provs = FleetTables(spark, folder).table("providers")
    return feeds.backfill_ranges(provs.select("provider_id"), start, end, duration_seconds).select(
        "provider_id", "ordinal", "range_start", "range_end"
    )


def feed_requests(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, duration_seconds: int = BACKFILL_SECONDS
) -> DataFrame:
    """Request parameters per registered operator, feed and range, by API version."""
    provs = FleetTables(spark, folder).table("providers")
    return feeds.feed_requests(provs, start, end, duration_seconds)


def read_provider_feeds(
    spark: SparkSession, folder: str, start: str = PERIOD_START, end: str = PERIOD_END, duration_seconds: int = BACKFILL_SECONDS
) -> DataFrame:
    """Fetch every operator's feeds for the request ranges, following next links.

    Pages are answered from the stored pages table, which stands in for the operators' APIs.
    """
    t = FleetTables(spark, folder)
    provs = t.table("providers")
    reqs = feeds.request_urls(feeds.feed_requests(provs, start, end, duration_seconds), provs)
    return feeds.read_feeds(reqs, feeds.table_transport(t.table("feed_pages")))

