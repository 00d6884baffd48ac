"""Shared-mobility fleet analytics on Spark.

Reads the status events, trips and vehicle snapshots that scooter, bike, moped and car
operators report to a city; validates, deduplicates and upserts them; geofences events and
routes; rebuilds each vehicle's timeline; and reports time-weighted fleet availability and
daily deployments. Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so plans stay declarative and Catalyst can prune, push down and pipeline them.
"""

__version__ = "0.1.0"
