"""Column functions: GeoJSON parsing, epoch and wall-clock time, zones and ranges."""

from fleetspark.functions.geojson import epoch_timestamp, feature_point, feature_time, parse_feature
from fleetspark.functions.timeutil import from_local_time, local_time, time_range
from fleetspark.functions.zones import Zone, load_zones, within

__all__ = [
    "Zone",
    "epoch_timestamp",
    "feature_point",
    "feature_time",
    "from_local_time",
    "load_zones",
    "local_time",
    "parse_feature",
    "time_range",
    "within",
]
