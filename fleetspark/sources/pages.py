"""Feed pages: JSON payloads ``{"version", "data": {<feed>: [records]}, "links"}``.

Pages arrive as rows (``page_id, provider_id, feed, url, fetched_at, body``) or as JSON files.
Records stay raw JSON text until they are validated; typed parsing uses explicit schemas and
the JSON type of every field, so a mistyped value becomes null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.geojson import epoch_timestamp
from fleetspark.session import spread
from fleetspark.sources.feeds import version_at_least
from fleetspark.schemas import EPOCH_MILLIS_THRESHOLD, STATUS_CHANGES, TRIPS, VEHICLES

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("data", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("links", T.MapType(T.StringType(), T.StringType())),
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.LongType()),
    ]
)

# JSON kind of every record field per feed: str, int, num, obj or arr (array of text).
FLEET_KINDS = {
    "provider_id": "str",
    "provider_name": "str",
    "device_id": "str",
    "vehicle_id": "str",
    "vehicle_type": "str",
    "propulsion_type": "arr",
}
FIELD_KINDS = {
    "status_changes": {
        **FLEET_KINDS,
        "event_type": "str",
        "event_type_reason": "str",
        "event_time": "int",
        "publication_time": "int",
        "event_location": "obj",
        "battery_pct": "num",
        "associated_trip": "str",
        "associated_ticket": "str",
    },
    "trips": {
        **FLEET_KINDS,
        "trip_id": "str",
        "trip_duration": "int",
        "trip_distance": "int",
        "route": "obj",
        "accuracy": "int",
        "start_time": "int",
        "end_time": "int",
        "parking_verification_url": "str",
        "standard_cost": "int",
        "actual_cost": "int",
        "currency": "str",
        "publication_time": "int",
    },
    "vehicles": {
        **FLEET_KINDS,
        "last_event_time": "int",
        "last_event_type": "str",
        "last_event_type_reason": "str",
        "last_event_location": "obj",
        "current_location": "obj",
        "battery_pct": "num",
    },
}
FIELD_KINDS["events"] = FIELD_KINDS["status_changes"]
TIME_FIELDS = {"event_time", "publication_time", "start_time", "end_time", "last_event_time"}
# Stored table of each feed; typed integers take the width the table declares.
FEED_TABLES = {"status_changes": STATUS_CHANGES, "events": STATUS_CHANGES, "trips": TRIPS, "vehicles": VEHICLES}


#: Stands between the pages of a file, as in JSON text sequences; JSON text can't contain it.
SEPARATOR = "\x1e"


def write_page_files(pages: DataFrame, path: str) -> None:
    """Write page bodies as they are to files in a folder per feed, each after a line with its ``page_id``.

    Many pages share a file. A raw separator, which no JSON text has, is written as its escape.
    """
    body = F.replace(F.col("body"), F.lit(SEPARATOR), F.lit("\\u001e"))
    rows = pages.select("feed", F.concat(F.col("page_id").cast("string"), F.lit("\n"), F.coalesce(body, F.lit(""))).alias("value"))
    rows.write.partitionBy("feed").option("lineSep", SEPARATOR).text(path)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``page_id``, ``feed`` and ``body`` of every page in the files below a folder.

    Spark cuts large files between pages, so one file is read by many tasks. Line breaks and broken
    JSON are part of a body like any other text.
    """
    files = spark.read.schema("value string, feed string").option("lineSep", SEPARATOR).text(path)
    end = F.locate("\n", F.col("value"))
    return files.select(F.expr("substring(value, 1, locate('\n', value) - 1)").try_cast("long").alias("page_id"), "feed", F.substring("value", end + 1, F.length("value")).alias("body"))


def page_summary(pages: DataFrame, threshold: int = EPOCH_MILLIS_THRESHOLD) -> DataFrame:
    """What each page says of itself: ``version``, number of ``records`` of its feed, ``last_updated``.

    A body that is not whole JSON has no version and no records.
    """
    found = parse_pages(pages)
    own = F.when(F.col("data_key") == F.col("feed"), F.size("records"))
    return found.select(
        "page_id", "feed", F.when(F.col("version") != "", F.col("version")).alias("version"), F.coalesce(F.greatest(own, F.lit(0)), F.lit(0)).alias("records"),
        epoch_timestamp("page_last_updated", threshold).alias("last_updated"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page-level view: parse state, version, data keys and the raw records of its feed.

    Adds ``parsed`` (the body is a JSON object), ``version`` ('' when absent), ``data_keys``,
    ``data_key`` (the page's feed, or the first key of a page that lacks it), ``records`` (raw JSON
    text of the records under that key), ``next_url`` and ``page_failed``: a page fails
    when its body does not parse, its data lacks its feed's key, or the version is unexpected
    (checked by :func:`with_page_verdict`).
    """
    # Each page expands into many records whose checks are CPU-bound; spread a narrow page
    # table first (record-level filters stay above the record explode, so they run spread too).
    pages = spread(pages)
    v = F.expr("try_parse_json(body)")
    parsed = pages.withColumn("_v", v).withColumn(
        "parsed", F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    )
    p = F.from_json("body", PAGE_SCHEMA)
    out = parsed.withColumn("_p", F.when(F.col("parsed"), p))
    keys = F.map_keys("_p.data")
    data_key = F.when(F.array_contains(keys, F.col("feed")), F.col("feed")).otherwise(F.get(keys, F.lit(0)))
    return out.select(
        *pages.columns,
        "parsed",
        F.when(F.col("parsed"), F.coalesce(F.col("_p.version"), F.lit(""))).alias("version"),
        F.map_keys("_p.data").alias("data_keys"),
        data_key.alias("data_key"),
        F.col("_p.data")[data_key].alias("records"),
        F.col("_p.links")["next"].alias("next_url"),
        F.col("_p.last_updated").alias("page_last_updated"),
        F.col("_p.ttl").alias("page_ttl"),
    )


def with_page_verdict(pages: DataFrame, expected_version: str, or_later: bool = False) -> DataFrame:
    """Adds ``page_ok``: parsed, expected version (``or_later``) and a data array under the feed's own key."""
    version = F.col("version") == F.lit(expected_version)
    if or_later:
        version = version_at_least(F.col("version"), expected_version)
    ok = F.col("parsed") & version & (F.col("data_key") == F.col("feed")) & F.col("records").isNotNull()
    return pages.withColumn("page_ok", F.coalesce(ok, F.lit(False)))


def feed_pages_only(pages: DataFrame) -> DataFrame:
    """The parsed pages that have their records under their own feed's key."""
    return pages.filter(F.col("data_key") == F.col("feed")).drop("data_key")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of each parsed page: page columns, ``position`` from 0 and ``record``."""
    keep = [F.col(c).alias("page_provider_id") if c == "provider_id" else F.col(c) for c in pages.columns if c not in ("body", "records")]
    return pages.filter(F.col("parsed")).select(*keep, F.posexplode("records").alias("position", "record")).withColumn(
        "position", F.col("position").cast("int")
    )


def kind_ok(kind: Column, expected: str) -> Column:
    """Does a JSON type name match an expected kind."""
    if expected == "str":
        return kind == "STRING"
    if expected == "int":
        return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    if expected == "num":
        return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    if expected == "obj":
        return kind.startswith("OBJECT")
    if expected == "arr":
        return kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    raise ValueError(expected)


def present(v: Column, field: str) -> Column:
    """The field exists and is not JSON null."""
    x = F.variant_get(v, f"$.{field}", "variant")
    return x.isNotNull() & ~F.is_variant_null(x)


def typed_records(records: DataFrame, feed: str, threshold: int = EPOCH_MILLIS_THRESHOLD) -> DataFrame:
    """Typed fields of raw records by name; missing or mistyped values are null.

    Epoch times become instants (milliseconds at or above ``threshold``); objects such as
    locations and routes stay JSON text; text is copied as is.
    """
    kinds = FIELD_KINDS[feed]
    table = FEED_TABLES[feed]
    text_schema = T.StructType([T.StructField(f, T.StringType()) for f, k in kinds.items() if k == "obj"])
    rv = F.try_parse_json(F.col("record"))
    df = records.withColumn("_rv", rv).withColumn("_obj", F.from_json("record", text_schema))
    cols = []
    for field, kind in kinds.items():
        x = F.variant_get(F.col("_rv"), f"$.{field}", "variant")
        ok = kind_ok(F.schema_of_variant(x), kind)
        if kind == "str":
            val = F.variant_get(x, "$", "string")
        elif kind == "int":
            val = F.variant_get(x, "$", "bigint")
        elif kind == "num":
            val = F.variant_get(x, "$", "double")
        elif kind == "arr":
            val = F.variant_get(x, "$", "array<string>")
        else:
            val = F.col("_obj")[field]
        val = F.when(ok, val)
        if field in TIME_FIELDS:
            val = epoch_timestamp(val, threshold)
        elif kind == "int" and field in table.fieldNames():
            # A value beyond the column's range is mistyped for that column, so it becomes null.
            val = val.try_cast(table[field].dataType)
        cols.append(val.alias(field))
    keep = [c for c in records.columns if c not in ("record", "_rv", "_obj") and c not in kinds]
    return df.select(*keep, *cols)


def parse_status_changes(pages: DataFrame) -> DataFrame:
    """Status-change pages (and the events feed) to typed rows, one per record."""
    recs = page_records(feed_pages_only(parse_pages(pages.filter(F.col("feed").isin("status_changes", "events")))))
    return typed_records(recs, "status_changes")


def parse_trips(pages: DataFrame) -> DataFrame:
    """Trip pages to typed rows; a missing or null currency becomes 'USD'."""
    recs = page_records(feed_pages_only(parse_pages(pages.filter(F.col("feed") == "trips"))))
    return typed_records(recs, "trips").withColumn("currency", F.coalesce("currency", F.lit("USD")))


def parse_vehicles(pages: DataFrame, threshold: int = EPOCH_MILLIS_THRESHOLD) -> DataFrame:
    """Vehicle pages to typed snapshots; ``last_updated`` and ``ttl`` come from the page."""
    return typed_vehicles(page_records(feed_pages_only(parse_pages(pages.filter(F.col("feed") == "vehicles")))), threshold)


def typed_vehicles(records: DataFrame, threshold: int = EPOCH_MILLIS_THRESHOLD) -> DataFrame:
    """Typed snapshots of raw vehicle records, with ``last_updated`` and ``ttl`` of their page."""
    out = typed_records(records, "vehicles", threshold)
    return out.withColumn("last_updated", epoch_timestamp("page_last_updated", threshold)).withColumn(
        "ttl", F.col("page_ttl").try_cast("int")
    ).drop("page_last_updated", "page_ttl")


def render_page(version: Column, feed: Column, records: Column) -> Column:
    """JSON text of a page holding raw record texts, in the given order."""
    return F.concat(
        F.lit('{"version": '),
        F.regexp_extract(F.to_json(F.struct(version.alias("v"))), r'^\{"v":(.*)\}$', 1),
        F.lit(', "data": {"'),
        feed,
        F.lit('": ['),
        F.array_join(records, ", "),
        F.lit("]}}"),
    )
