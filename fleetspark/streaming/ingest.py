"""Feed pages and trips read as streams into stored tables.

Every micro-batch is validated and reduced to one row a key, and only these rows are written, as a
change log (``fleetspark.sources.changes``): no batch reads or rewrites the table. What counts is told
by page and position, or by the load order of trips, so batches may arrive in any order and run again.
There is no watermark: late rows are kept, since backfills deliver older data after newer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.zones import Zone
from fleetspark.operators import load, routes
from fleetspark.plans.loads import checked_records, status_change_rows, trip_rows
from fleetspark.schemas import FEED_PAGES, FEED_VERSION, STATUS_CHANGE_KEY, STATUS_CHANGE_UPDATES, STATUS_CHANGES, TRIP_KEY, TRIP_UPDATES, TRIPS
from fleetspark.sources.changes import ChangeLog

#: Ids that a batch may give to its rows.
IDS_A_BATCH = 1 << 32


def run_stream(
    spark: SparkSession, schema: T.StructType, path: str, log: ChangeLog, changes: Callable[[DataFrame, int], DataFrame], checkpoint: str, max_files_per_trigger: int
) -> DataFrame:
    """Log the changes of every file that has arrived under ``path``; returns the table with them.

    It stops after the last file and goes on from there when started on the same checkpoint. A new
    checkpoint is a new stream, whose batches don't take the place of the others' ones.
    """

    def run(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        log.append(changes(batch, number), stream, number)

    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    query = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return log.read(spark)


def stream_ingest_status_changes(
    spark: SparkSession, pages_path: str, stored: DataFrame, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Ingest status-change pages arriving as Parquet files under ``pages_path``.

    ``stored`` fills the table when its folder is empty. Returns the merged table; its rows also tell
    the page and position that they were last changed by.
    """
    log = ChangeLog(table_dir, STATUS_CHANGE_KEY, ["page_id", "position"], STATUS_CHANGE_UPDATES)
    log.create(load.dedupe_records(stored))
    first_id = log.last_id(spark) + 1

    def changes(batch: DataFrame, number: int) -> DataFrame:
        rows = status_change_rows(checked_records(batch.filter(F.col("feed") == "status_changes")))
        return load.assign_sequence(rows, first_id + number * IDS_A_BATCH)

    return run_stream(spark, FEED_PAGES, pages_path, log, changes, checkpoint, max_files_per_trigger)


def stream_ingest_trips(
    spark: SparkSession, pages_path: str, stored: DataFrame, table_dir: str, checkpoint: str, city: Zone, district: Zone, version: str = FEED_VERSION, max_files_per_trigger: int = 1
) -> DataFrame:
    """Ingest trip pages arriving as Parquet files under ``pages_path``, with route summaries.

    Of the ``stored`` trips, which fill the table when its folder is empty, the routes are summed up
    once; after that only those of the trips in a batch. Returns the merged trips with the summaries
    of their routes.
    """
    log = ChangeLog(table_dir, TRIP_KEY, ["page_id", "position"], [*TRIP_UPDATES, *routes.SUMMARY_FIELDS])
    log.create(routes.with_summary(load.dedupe_records(stored, TRIP_KEY, fold={*TRIP_KEY}), city, district))
    first_id = log.last_id(spark) + 1

    def changes(batch: DataFrame, number: int) -> DataFrame:
        rows = trip_rows(checked_records(batch.filter(F.col("feed") == "trips"), version), {*TRIP_KEY})
        return load.assign_sequence(routes.with_summary(rows, city, district), first_id + number * IDS_A_BATCH)

    return run_stream(spark, FEED_PAGES, pages_path, log, changes, checkpoint, max_files_per_trigger)


def stream_route_summaries(
    spark: SparkSession, trips_path: str, table_dir: str, checkpoint: str, city: Zone, district: Zone, max_files_per_trigger: int = 1
) -> DataFrame:
    """Keep a route summary per trip as trip rows arrive; later deliveries replace it.

    A summary is replaced only by one from a row with a larger ``sequence_id``, so the final
    table equals the summary of each trip's latest row whatever the arrival order.
    """

    def summaries(trips: DataFrame, number: int = 0) -> DataFrame:
        latest = routes.latest_trips(trips.select(*TRIP_KEY, "sequence_id", "route"))
        return routes.with_summary(latest, city, district).drop("route")

    log = ChangeLog(table_dir, TRIP_KEY, ["sequence_id"], routes.SUMMARY_FIELDS)
    log.create(summaries(spark.createDataFrame([], TRIPS)))
    return run_stream(spark, TRIPS, trips_path, log, summaries, checkpoint, max_files_per_trigger)


def stream_current_fleet(spark: SparkSession, events_path: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep a list of the vehicles on the street as status changes arrive: those not removed last.

    A vehicle's latest event is the largest by ``event_time``, then ``sequence_id``. The list also
    remembers removed vehicles, so a late event brings none back. Ids match in any case.
    """
    key = ["provider_id", "device_id"]

    def latest(events: DataFrame, number: int = 0) -> DataFrame:
        return load.dedupe_records(events, key, ["event_time", "sequence_id"], {*key})

    log = ChangeLog(table_dir, key, ["event_time", "sequence_id"], [c for c in STATUS_CHANGES.names if c not in (*key, "event_time", "sequence_id")])
    log.create(latest(spark.createDataFrame([], STATUS_CHANGES)))
    return run_stream(spark, STATUS_CHANGES, events_path, log, latest, checkpoint, max_files_per_trigger).filter("event_type <> 'removed'")
