"""Reference SQL (DuckDB dialect) for the availability and deployment jobs.

Each constant is a self-contained query over the stored tables registered as views under
their names. They state the results plainly — every window against every day, every point
against every edge — and the tests compare the Spark jobs with them on small tables.
"""

# Zone edges from the GeoJSON polygons: consecutive ring vertices, degenerate edges dropped.
_ZONE_EDGES = """
zone_rings AS (
    SELECT zone_id, zone_name, CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][]) AS rings FROM zones
),
zone_edges AS (
    SELECT zone_id, zone_name,
           r.ring[i][1] AS x1, r.ring[i][2] AS y1, r.ring[i + 1][1] AS x2, r.ring[i + 1][2] AS y2
    FROM (SELECT zone_id, zone_name, unnest(rings) AS ring FROM zone_rings) r,
         range(1, len(r.ring)) AS t(i)
    WHERE r.ring[i][1] <> r.ring[i + 1][1] OR r.ring[i][2] <> r.ring[i + 1][2]
)"""


def _inside(points: str, name: str) -> str:
    """CTE ``<name>_flags``: distinct (lon, lat) of ``points`` with ``inside`` for zone ``name``."""
    return f"""
{name}_pip AS (
    SELECT p.lon, p.lat, e.zone_id,
           sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                     AND ((((p.lon - e.x1) * (e.y2 - e.y1) - (p.lat - e.y1) * (e.x2 - e.x1)) < 0) = (e.y2 > e.y1))
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or(((p.lon - e.x1) * (e.y2 - e.y1) - (p.lat - e.y1) * (e.x2 - e.x1)) = 0
                   AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM (SELECT DISTINCT lon, lat FROM {points} WHERE lon IS NOT NULL AND lat IS NOT NULL) p
    JOIN zone_edges e ON e.zone_name = '{name}'
    GROUP BY ALL
),
{name}_flags AS (
    SELECT lon, lat, bool_or(crossings % 2 = 1 AND NOT on_edge) AS inside FROM {name}_pip GROUP BY lon, lat
)"""


_STATUS_POINTS = """
sc_points AS (
    SELECT s.*,
           CASE WHEN json_extract_string(event_location, '$.geometry.type') = 'Point'
                     AND json_array_length(event_location, '$.geometry.coordinates') >= 2
                THEN TRY_CAST(json_extract(event_location, '$.geometry.coordinates[0]') AS DOUBLE) END AS lon,
           CASE WHEN json_extract_string(event_location, '$.geometry.type') = 'Point'
                     AND json_array_length(event_location, '$.geometry.coordinates') >= 2
                THEN TRY_CAST(json_extract(event_location, '$.geometry.coordinates[1]') AS DOUBLE) END AS lat
    FROM status_changes s
)"""

_IN_CITY = (
    "WITH "
    + _ZONE_EDGES.strip()
    + ","
    + _STATUS_POINTS
    + ","
    + _inside("sc_points", "city")
    + ",\nin_city AS (SELECT p.* FROM sc_points p JOIN city_flags f USING (lon, lat) WHERE f.inside)"
)

IN_CITY_STATUS_CHANGES_SQL = _IN_CITY + """
SELECT sequence_id, device_id, event_time, event_type FROM in_city
"""

_TIMELINE = """,
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider_id, vehicle_type, device_id ORDER BY event_time, sequence_id) AS rn,
           lead(event_type = 'available') OVER (PARTITION BY provider_id, vehicle_type, device_id ORDER BY event_time, sequence_id) AS next_avail
    FROM in_city
),
kept AS (
    SELECT * FROM numbered WHERE next_avail IS NULL OR next_avail <> (event_type = 'available')
),
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY provider_id, vehicle_type, device_id ORDER BY event_time, sequence_id) AS row_num FROM kept
),
idle AS (
    SELECT provider_id, provider_name, device_id, vehicle_type,
           event_type AS start_event_type, event_type_reason AS start_reason,
           nxt_type AS end_event_type, nxt_reason AS end_reason,
           event_time AS start_time, nxt_time AS end_time, [lon, lat] AS event_location, event_location AS location
    FROM (
        SELECT *, lead(event_time) OVER w AS nxt_time, lead(event_type) OVER w AS nxt_type, lead(event_type_reason) OVER w AS nxt_reason
        FROM timeline WINDOW w AS (PARTITION BY provider_id, vehicle_type, device_id ORDER BY row_num)
    ) WHERE event_type = 'available'
)"""

SEQUENCE_EVENTS_SQL = _IN_CITY + _TIMELINE + """
SELECT provider_id, vehicle_type, device_id, sequence_id, event_time, event_type, event_type_reason, rn AS row_num FROM numbered
"""

DEVICE_TIMELINE_SQL = _IN_CITY + _TIMELINE + """
SELECT provider_id, vehicle_type, device_id, sequence_id, event_time, event_type, event_type_reason, row_num FROM timeline
"""

IDLE_WINDOWS_SQL = _IN_CITY + _TIMELINE + """
SELECT provider_id, provider_name, vehicle_type, device_id, start_time, start_event_type, start_reason, location AS event_location,
       end_time, end_event_type, end_reason
FROM idle
"""

# Route points: distinct features per trip row, judged on the parsed feature.
_TRIPS = """,
latest_trips AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY provider_id, trip_id ORDER BY sequence_id DESC) = 1
),
features AS (
    SELECT DISTINCT t.provider_id, t.trip_id,
           json_extract_string(f, '$.type') AS ftype,
           CASE WHEN json_type(f, '$.properties.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.properties.timestamp') AS BIGINT) END AS raw,
           json_extract_string(f, '$.geometry.type') AS gtype,
           CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[]) AS coords
    FROM latest_trips t, unnest(CAST(json_extract(t.route, '$.features') AS JSON[])) AS u(f)
),
route_pts AS (
    SELECT provider_id, trip_id, raw,
           CASE WHEN gtype = 'Point' AND len(coords) >= 2 THEN coords[1] END AS lon,
           CASE WHEN gtype = 'Point' AND len(coords) >= 2 THEN coords[2] END AS lat,
           CASE WHEN raw IS NULL THEN NULL WHEN raw >= 100000000000 THEN raw * 1000 ELSE raw * 1000000 END AS ts_us
    FROM features
),""" + _inside("route_pts", "city").lstrip("\n") + "," + _inside("route_pts", "downtown") + """,
flagged AS (
    SELECT p.*, coalesce(c.inside, false) AS in_city, coalesce(d.inside, false) AS downtown
    FROM route_pts p LEFT JOIN city_flags c USING (lon, lat) LEFT JOIN downtown_flags d USING (lon, lat)
),
summary AS (
    SELECT t.provider_id, t.trip_id,
           count(f.trip_id) AS num_points,
           count(*) FILTER (WHERE f.in_city) AS num_city_points,
           count(*) FILTER (WHERE f.downtown) AS num_downtown_points,
           min(f.ts_us) FILTER (WHERE f.in_city) AS first_us,
           max(f.ts_us) FILTER (WHERE f.in_city) AS last_us,
           arg_min([f.lon, f.lat], (f.ts_us, f.lon, f.lat)) FILTER (WHERE f.in_city AND f.ts_us IS NOT NULL) AS first_city_point,
           arg_min([f.lon, f.lat], (-f.ts_us, f.lon, f.lat)) FILTER (WHERE f.in_city AND f.ts_us IS NOT NULL) AS last_city_point
    FROM latest_trips t LEFT JOIN flagged f USING (provider_id, trip_id)
    GROUP BY ALL
),
city_trips AS (
    SELECT t.provider_id, t.provider_name, t.device_id, t.vehicle_type, t.trip_id, t.start_time, t.end_time,
           t.trip_duration, t.trip_distance, make_timestamp(s.first_us) AS first_city_time,
           make_timestamp(s.last_us) AS last_city_time, s.first_city_point, s.last_city_point, s.num_city_points
    FROM latest_trips t JOIN summary s USING (provider_id, trip_id) WHERE s.num_city_points > 0
),
trip_w AS (
    SELECT provider_id, provider_name, device_id, vehicle_type,
           'reserved' AS start_event_type, 'user_pick_up' AS start_reason, 'available' AS end_event_type, 'user_drop_off' AS end_reason,
           first_city_time AS start_time, last_city_time AS end_time, first_city_point AS event_location
    FROM city_trips
)"""

_ROUTES = "WITH " + _ZONE_EDGES.strip() + _TRIPS

ROUTE_SUMMARY_SQL = _ROUTES + """
SELECT provider_id, trip_id, num_points, num_city_points, num_downtown_points,
       make_timestamp(first_us) AS first_city_time, make_timestamp(last_us) AS last_city_time,
       first_city_point, last_city_point
FROM summary
"""

CITY_TRIPS_SQL = _ROUTES + """
SELECT provider_id, provider_name, device_id, vehicle_type, trip_id, start_time, end_time, trip_duration, trip_distance,
       first_city_time, last_city_time, first_city_point
FROM city_trips
"""

_WINDOWS = _IN_CITY + _TIMELINE + _TRIPS.replace("WITH ", "", 1).replace(_inside("route_pts", "city").lstrip("\n"), _inside("route_pts", "city").lstrip("\n").replace("city_pip", "rcity_pip").replace("city_flags", "rcity_flags")).replace("LEFT JOIN city_flags c", "LEFT JOIN rcity_flags c") + """,
windows AS (
    SELECT DISTINCT provider_id, provider_name, device_id, vehicle_type, start_event_type, start_reason, end_event_type, end_reason,
           epoch_us(start_time) AS s_us, epoch_us(end_time) AS e_us, event_location
    FROM (SELECT provider_id, provider_name, device_id, vehicle_type, start_event_type, start_reason, end_event_type, end_reason,
                 start_time, end_time, event_location FROM idle
          UNION ALL
          SELECT provider_id, provider_name, device_id, vehicle_type, start_event_type, start_reason, end_event_type, end_reason,
                 start_time, end_time, event_location FROM trip_w)
)"""

AVAILABILITY_WINDOWS_SQL = _WINDOWS + """
SELECT provider_id, provider_name, device_id, vehicle_type, start_event_type, start_reason, end_event_type, end_reason,
       make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time
FROM windows
"""

# 24-hour days from 2025-02-01 UTC while the day starts before 2025-04-01; no cutoff.
DAILY_AVAILABILITY_SQL = _WINDOWS + """,
days AS (
    SELECT epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') + d * 86400000000 AS d_s,
           epoch_us(TIMESTAMPTZ '2025-02-01 00:00:00+00') + (d + 1) * 86400000000 AS d_e
    FROM range(0, 59) AS r(d)
),
pairs AS (SELECT DISTINCT provider_name, vehicle_type FROM windows),
clipped AS (
    SELECT w.provider_name, w.vehicle_type, d.d_s,
           greatest(least(coalesce(w.e_us // 1000000 * 1000000, d.d_e), d.d_e) - greatest(w.s_us // 1000000 * 1000000, d.d_s), 0) AS us
    FROM windows w JOIN days d
      ON (w.e_us IS NULL AND w.s_us < d.d_e)
      OR (w.e_us IS NOT NULL AND ((w.s_us <= d.d_s AND w.e_us > d.d_s) OR (w.s_us < d.d_e AND w.e_us >= d.d_e) OR (w.s_us >= d.d_s AND w.e_us <= d.d_e)))
)
SELECT p.provider_name, p.vehicle_type, make_timestamp(d.d_s) AS start_time, make_timestamp(d.d_e) AS end_time,
       coalesce(sum(c.us), 0) / 86400000000.0 AS avg_availability, -1 AS cutoff
FROM pairs p CROSS JOIN days d
LEFT JOIN clipped c ON c.provider_name = p.provider_name AND c.vehicle_type = p.vehicle_type AND c.d_s = d.d_s
GROUP BY ALL
"""

_CITY_EVENTS = (
    "WITH "
    + _ZONE_EDGES.strip()
    + ","
    + _STATUS_POINTS
    + ","
    + _inside("sc_points", "city")
    + ","
    + _inside("sc_points", "downtown")
    + """,
city_events AS (
    SELECT p.*, timezone('America/Los_Angeles', p.event_time) AS event_time_local, coalesce(d.inside, false) AS downtown
    FROM sc_points p JOIN city_flags c USING (lon, lat) LEFT JOIN downtown_flags d USING (lon, lat)
    WHERE c.inside
)"""
)

# Ratios rounded half up to two places in integer arithmetic: floor((200 a + b) / 2 b) / 100.
DEPLOYMENT_REPORT_SQL = _CITY_EVENTS + """,
dep AS (
    SELECT provider_name, vehicle_type, date_trunc('day', event_time_local) AS event_day,
           count(*) AS n, count(DISTINCT device_id) AS d, count(DISTINCT date_trunc('hour', event_time_local)) AS h,
           count(*) FILTER (WHERE downtown) AS k
    FROM city_events
    WHERE event_type = 'available' AND event_type_reason IS DISTINCT FROM 'user_drop_off'
    GROUP BY ALL
)
SELECT provider_name, vehicle_type, event_day,
       d AS distinct_devices, n AS deployments, ((200 * n + d) // (2 * d)) / 100.0 AS deploys_per_device,
       h AS hours_active, ((200 * n + h) // (2 * h)) / 100.0 AS deploys_per_hour, ((200 * d + h) // (2 * h)) / 100.0 AS devices_per_hour,
       k AS downtown_deployments, n - k AS non_downtown_deployments,
       ((200 * k + n) // (2 * n)) / 100.0 AS downtown_pct, ((200 * (n - k) + n) // (2 * n)) / 100.0 AS non_downtown_pct
FROM dep
"""

DEPLOYMENTS_DAILY_SQL = f"""
WITH report AS ({DEPLOYMENT_REPORT_SQL})
SELECT provider_name, vehicle_type, event_day, deployments, distinct_devices, deploys_per_device, downtown_pct FROM report
"""

# Largest sequence_id wins; between rows equal in it, a battery value beats a null.
DEDUPE_STATUS_CHANGES_SQL = """
SELECT provider_id, lower(device_id) AS device_id, event_type, event_type_reason, event_time, battery_pct, sequence_id
FROM status_changes
QUALIFY row_number() OVER (PARTITION BY provider_id, lower(device_id), event_type, event_type_reason, event_time
                           ORDER BY sequence_id DESC, battery_pct DESC NULLS LAST) = 1
"""


# Overlap rule for a window [s_us, e_us] (open when e_us is null) and a range [S, E] in
# microseconds, with cutoff c in days: closed windows meet the range and, for c > 0, last no
# more than c whole days; open windows start before E, or for c > 0 within [S - c days, E].
def _passes(s: str, e: str, lo: str, hi: str, c: int) -> str:
    meets = f"(({s} <= {lo} AND {e} > {lo}) OR ({s} < {hi} AND {e} >= {hi}) OR ({s} >= {lo} AND {e} <= {hi}))"
    if c > 0:
        closed = f"({meets} AND ({e} - {s}) // 86400000000 <= {c})"
        opened = f"({s} >= {lo} - {c} * 86400000000 AND {s} <= {hi})"
    else:
        closed, opened = meets, f"({s} < {hi})"
    return f"(({e} IS NOT NULL AND {closed}) OR ({e} IS NULL AND {opened}))"


def _us(ts: str) -> str:
    return f"epoch_us(TIMESTAMPTZ '{ts}+00')"


# Whole-second length of [s, e] clipped to [lo, hi]; an open end is taken as hi. DuckDB's
# greatest and least skip nulls, so callers must not pass a missing window.
def _clipped(s: str, e: str, lo: str, hi: str) -> str:
    return f"greatest(least(coalesce({e} // 1000000 * 1000000, {hi}), {hi}) - greatest({s} // 1000000 * 1000000, {lo}), 0)"


_MAR1, _MAR2 = _us("2025-03-01 00:00:00"), _us("2025-03-02 00:00:00")

OVERLAPPING_WINDOWS_SQL = _WINDOWS + f"""
SELECT device_id, make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time, start_reason
FROM windows WHERE {_passes("s_us", "e_us", _MAR1, _MAR2, -1)}
"""

OVERLAPPING_WINDOWS_CUTOFF_SQL = _WINDOWS + f"""
SELECT device_id, make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time
FROM windows WHERE {_passes("s_us", "e_us", _MAR1, _MAR2, 2)}
"""

QUERY_AVAILABILITY_SQL = _WINDOWS + f"""
SELECT device_id, make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time, end_event_type
FROM windows
WHERE {_passes("s_us", "e_us", _us("2025-03-10 00:00:00"), _us("2025-03-11 00:00:00"), 2)}
  AND lower(provider_name) = 'kestrel ride' AND vehicle_type IN ('scooter')
  AND start_event_type IN ('available') AND end_event_type IN ('reserved', 'removed')
"""

FILTER_FLEET_SQL = _WINDOWS + """
SELECT provider_name, vehicle_type, device_id, make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time
FROM windows WHERE lower(provider_name) = 'brisa move' AND vehicle_type IN ('scooter', 'bicycle')
"""

_PERIOD = (_us("2025-02-01 00:00:00"), _us("2025-04-01 00:00:00"))

# Every window against every 24-hour day of the period, clipped to the day.
WINDOWS_BY_DAY_SQL = _WINDOWS + f""",
days AS (
    SELECT {_PERIOD[0]} + d * 86400000000 AS d_s, {_PERIOD[0]} + (d + 1) * 86400000000 AS d_e FROM range(0, 59) AS r(d)
)
SELECT w.provider_name, w.vehicle_type, w.device_id, make_timestamp(d.d_s) AS day_start,
       make_timestamp(greatest(w.s_us // 1000000 * 1000000, d.d_s)) AS clip_start,
       make_timestamp(least(coalesce(w.e_us // 1000000 * 1000000, d.d_e), d.d_e)) AS clip_end,
       {_clipped("w.s_us", "w.e_us", "d.d_s", "d.d_e")} // 1000000 AS seconds
FROM windows w JOIN days d ON {_passes("w.s_us", "w.e_us", "d.d_s", "d.d_e", -1)}
"""

AVERAGE_AVAILABILITY_SQL = _WINDOWS + f"""
SELECT provider_name, vehicle_type,
       sum({_clipped("s_us", "e_us", _PERIOD[0], _PERIOD[1])}) / ({_PERIOD[1]} - {_PERIOD[0]})::DOUBLE AS avg_availability
FROM windows WHERE {_passes("s_us", "e_us", _PERIOD[0], _PERIOD[1], -1)}
GROUP BY ALL
"""

COUNT_WHERE_AVAILABILITY_SQL = _WINDOWS + f"""
SELECT provider_name, vehicle_type,
       sum(CASE WHEN start_reason IN ('rebalance_drop_off', 'service_start')
                THEN {_clipped("s_us", "e_us", _PERIOD[0], _PERIOD[1])} ELSE 0 END)
           / ({_PERIOD[1]} - {_PERIOD[0]})::DOUBLE AS avg_availability
FROM windows WHERE {_passes("s_us", "e_us", _PERIOD[0], _PERIOD[1], -1)}
GROUP BY ALL
"""

# One operator and type, every day of the period for each cutoff, empty days giving 0.
CUTOFF_SWEEP_SQL = _WINDOWS + f""",
days AS (
    SELECT {_PERIOD[0]} + d * 86400000000 AS d_s, {_PERIOD[0]} + (d + 1) * 86400000000 AS d_e FROM range(0, 59) AS r(d)
),
fleet AS (SELECT * FROM windows WHERE lower(provider_name) = 'kestrel ride' AND vehicle_type = 'scooter'),
sweep AS (
""" + "\n    UNION ALL\n".join(
    f"""    SELECT {c} AS cutoff, d.d_s, d.d_e,
           coalesce(sum(CASE WHEN w.s_us IS NOT NULL THEN {_clipped("w.s_us", "w.e_us", "d.d_s", "d.d_e")} END), 0) AS us
    FROM days d LEFT JOIN fleet w ON {_passes("w.s_us", "w.e_us", "d.d_s", "d.d_e", c)}
    GROUP BY ALL"""
    for c in (-1, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90)
) + """
)
SELECT cutoff, make_timestamp(d_s) AS start_time, make_timestamp(d_e) AS end_time, us / 86400000000.0 AS avg_availability
FROM sweep
"""

QUERY_TRIPS_SQL = f"""
WITH latest AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY provider_id, trip_id ORDER BY sequence_id DESC) = 1
)
SELECT provider_id, trip_id, provider_name, vehicle_type, start_time, end_time
FROM latest
WHERE lower(provider_name) = 'kestrel ride' AND vehicle_type IN ('scooter')
  AND {_passes("epoch_us(start_time)", "epoch_us(end_time)", _MAR1, _us("2025-03-08 00:00:00"), 2)}
"""

CITY_STATUS_CHANGES_SQL = _CITY_EVENTS + """
SELECT sequence_id, provider_name, vehicle_type, device_id, lon, lat, event_time_local,
       timezone('America/Los_Angeles', publication_time) AS publication_time_local,
       event_type = 'available' AND event_type_reason IS DISTINCT FROM 'user_drop_off' AS is_deployment,
       event_type_reason IS NOT DISTINCT FROM 'user_drop_off' AS is_user_drop_off, downtown
FROM city_events
"""

DEPLOYMENTS_SQL = f"SELECT * FROM ({CITY_STATUS_CHANGES_SQL}) WHERE is_deployment"

TRIP_WINDOWS_SQL = _ROUTES + """
SELECT provider_id, provider_name, device_id, vehicle_type, make_timestamp(epoch_us(start_time)) AS start_time,
       make_timestamp(epoch_us(end_time)) AS end_time, start_event_type, start_reason, end_event_type, end_reason
FROM trip_w
"""

UPGRADE_LEGACY_STATUS_CHANGES_SQL = """
SELECT provider_id, device_id, event_type, event_type_reason, event_time,
       CASE WHEN len(associated_trips) >= 1 THEN associated_trips[1] END AS associated_trip,
       NULL::TIMESTAMPTZ AS publication_time, NULL::VARCHAR AS associated_ticket, sequence_id
FROM legacy_status_changes
UNION ALL
SELECT provider_id, device_id, event_type, event_type_reason, event_time, associated_trip, publication_time,
       associated_ticket, sequence_id
FROM status_changes
"""

READ_ZONES_SQL = """
WITH rings AS (
    SELECT zone_id, zone_name, unnest(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])) AS ring FROM zones
)
SELECT zone_name, count(DISTINCT zone_id)::INTEGER AS polygons,
       sum(len(ring) - CASE WHEN len(ring) >= 2 AND ring[1] = ring[len(ring)] THEN 1 ELSE 0 END)::INTEGER AS vertices,
       min(list_min(list_transform(ring, lambda p: p[1]))) AS min_lon, min(list_min(list_transform(ring, lambda p: p[2]))) AS min_lat,
       max(list_max(list_transform(ring, lambda p: p[1]))) AS max_lon, max(list_max(list_transform(ring, lambda p: p[2]))) AS max_lat
FROM rings GROUP BY zone_name
"""


# Epoch integer (JSON integer only) to microseconds: milliseconds from 1e11 up, else seconds.
def _epoch_us(doc: str, path: str) -> str:
    raw = f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract({doc}, '{path}') AS BIGINT) END"
    return f"CASE WHEN ({raw}) >= 100000000000 THEN ({raw}) * 1000 ELSE ({raw}) * 1000000 END"


FEATURE_POINTS_SQL = "WITH " + _STATUS_POINTS.strip() + f"""
SELECT sequence_id, lon, lat, make_timestamp({_epoch_us("event_location", "$.properties.timestamp")}) AS feature_time
FROM sc_points
"""

EPOCH_TIMESTAMPS_SQL = f"""
WITH routes AS (SELECT sequence_id, CAST(json_extract(route, '$.features') AS JSON[]) AS fs FROM trips),
feats AS (SELECT r.sequence_id, i - 1 AS position, r.fs[i] AS f FROM routes r, range(1, len(r.fs) + 1) AS u(i))
SELECT sequence_id, position::INTEGER AS position,
       CASE WHEN json_type(f, '$.properties.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(f, '$.properties.timestamp') AS BIGINT) END AS raw,
       make_timestamp({_epoch_us("f", "$.properties.timestamp")}) AS ts
FROM feats
"""

LOCAL_EVENT_TIMES_SQL = """
SELECT sequence_id, event_time, timezone('America/Los_Angeles', event_time) AS local,
       timezone('America/Los_Angeles', timezone('America/Los_Angeles', event_time)) AS back
FROM status_changes
"""

TIME_RANGE_COMPLETION_SQL = """
SELECT sequence_id, least(start_time, start_time + to_seconds(trip_duration)) AS range_start,
       greatest(start_time, start_time + to_seconds(trip_duration)) AS range_end, abs(trip_duration)::BIGINT AS seconds
FROM trips
"""

RESOLVE_PROVIDERS_SQL = """
SELECT s.sequence_id, s.provider_id, s.provider_name, p.provider_name AS registry_name, p.api_version,
       lower(trim(s.provider_name)) <> lower(trim(p.provider_name)) AS name_differs
FROM status_changes s LEFT JOIN providers p ON lower(p.provider_id) = lower(s.provider_id)
"""

# Step function of concurrent windows over one day per pair: breakpoints at every clipped
# start and end and at the range ends, running count, next breakpoint as the slice end.
_PARTITION = _WINDOWS + f""",
meets AS (SELECT * FROM windows WHERE {_passes("s_us", "e_us", _MAR1, _MAR2, -1)}),
clipped AS (
    SELECT provider_name, vehicle_type, greatest(s_us // 1000000 * 1000000, {_MAR1}) AS a,
           least(coalesce(e_us // 1000000 * 1000000, {_MAR2}), {_MAR2}) AS b
    FROM meets
),
points AS (
    SELECT provider_name, vehicle_type, a AS t, 1 AS k FROM clipped WHERE b > a
    UNION ALL SELECT provider_name, vehicle_type, b AS t, -1 AS k FROM clipped WHERE b > a
    UNION ALL SELECT DISTINCT provider_name, vehicle_type, {_MAR1} AS t, 0 AS k FROM meets
    UNION ALL SELECT DISTINCT provider_name, vehicle_type, {_MAR2} AS t, 0 AS k FROM meets
),
breaks AS (SELECT provider_name, vehicle_type, t, sum(k) AS delta FROM points GROUP BY ALL),
slices AS (
    SELECT provider_name, vehicle_type, t, delta,
           sum(delta) OVER (PARTITION BY provider_name, vehicle_type ORDER BY t ROWS UNBOUNDED PRECEDING) AS cnt,
           lead(t) OVER (PARTITION BY provider_name, vehicle_type ORDER BY t) AS t_next
    FROM breaks
)"""

CONCURRENCY_PARTITION_SQL = _PARTITION + """
SELECT provider_name, vehicle_type, make_timestamp(t) AS start, make_timestamp(t_next) AS "end",
       delta::INTEGER AS delta, cnt::INTEGER AS count
FROM slices WHERE t_next IS NOT NULL
"""

PARTITION_STATS_SQL = _PARTITION + """
SELECT provider_name, vehicle_type, max((t_next - t) // 1000000)::BIGINT AS norm, count(*)::BIGINT AS dimension,
       sum(cnt * ((t_next - t) // 1000000)) / 86400.0 AS average
FROM slices WHERE t_next IS NOT NULL GROUP BY ALL
"""


# Daily averages of every pair for one cutoff, every day of the period, empty days giving 0.
def _daily_rows(c: int) -> str:
    return f"""
    SELECT p.provider_name, p.vehicle_type, d.d_s, d.d_e, {c} AS cutoff,
           coalesce(sum(CASE WHEN w.s_us IS NOT NULL THEN {_clipped("w.s_us", "w.e_us", "d.d_s", "d.d_e")} END), 0) / 86400000000.0 AS avg
    FROM (SELECT DISTINCT provider_name, vehicle_type FROM windows) p CROSS JOIN days d
    LEFT JOIN windows w ON w.provider_name = p.provider_name AND w.vehicle_type = p.vehicle_type
                       AND {_passes("w.s_us", "w.e_us", "d.d_s", "d.d_e", c)}
    GROUP BY ALL"""


def _merged_results(cutoffs: tuple[int, ...]) -> str:
    return _WINDOWS + f""",
days AS (
    SELECT {_PERIOD[0]} + d * 86400000000 AS d_s, {_PERIOD[0]} + (d + 1) * 86400000000 AS d_e FROM range(0, 59) AS r(d)
),
new AS (""" + "\n    UNION ALL".join(_daily_rows(c) for c in cutoffs) + """
),
fresh AS (
    SELECT provider_name, vehicle_type, make_timestamp(d_s) AS start_time, make_timestamp(d_e) AS end_time,
           avg AS avg_availability, cutoff::INTEGER AS cutoff
    FROM new
),
stored AS (
    SELECT DISTINCT provider_name, vehicle_type, make_timestamp(epoch_us(start_time)) AS start_time,
           make_timestamp(epoch_us(end_time)) AS end_time, avg_availability, cutoff
    FROM availability_history
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
    SELECT 1 FROM fresh f WHERE f.provider_name = s.provider_name AND f.vehicle_type = s.vehicle_type
      AND f.start_time = s.start_time AND f.end_time = s.end_time AND f.cutoff = s.cutoff
)
"""


SAVE_AVAILABILITY_COUNTS_SQL = _merged_results((-1, 2))
DAILY_AVAILABILITY_REPORT_SQL = _merged_results((-1,))


# Wall-clock version: windows and days in America/Los_Angeles local time, read as plain
# values, so a day across the spring clock change is still divided by 86400 seconds.
DAILY_AVAILABILITY_LOCAL_SQL = _WINDOWS + """,
local_windows AS (
    SELECT provider_name, vehicle_type,
           epoch_us(timezone('America/Los_Angeles', make_timestamp(s_us)::TIMESTAMPTZ)) AS s_us,
           epoch_us(timezone('America/Los_Angeles', make_timestamp(e_us)::TIMESTAMPTZ)) AS e_us
    FROM windows
),
days AS (
    SELECT epoch_us(TIMESTAMP '2025-02-01 00:00:00') + d * 86400000000 AS d_s,
           epoch_us(TIMESTAMP '2025-02-01 00:00:00') + (d + 1) * 86400000000 AS d_e
    FROM range(0, 59) AS r(d)
),
pairs AS (SELECT DISTINCT provider_name, vehicle_type FROM windows)
SELECT p.provider_name, p.vehicle_type, make_timestamp(d.d_s) AS start_time, make_timestamp(d.d_e) AS end_time,
       coalesce(sum(CASE WHEN w.s_us IS NOT NULL THEN """ + _clipped("w.s_us", "w.e_us", "d.d_s", "d.d_e") + """ END), 0)
           / 86400000000.0 AS avg_availability, -1 AS cutoff
FROM pairs p CROSS JOIN days d
LEFT JOIN local_windows w ON w.provider_name = p.provider_name AND w.vehicle_type = p.vehicle_type
      AND """ + _passes("w.s_us", "w.e_us", "d.d_s", "d.d_e", -1) + """
GROUP BY ALL
"""

# Report order: provider, vehicle type in declaration order, start, end (nulls last),
# device and start reason; rows equal in all of these are interchangeable in the output.
ORDER_AVAILABILITY_WINDOWS_SQL = _WINDOWS + """
SELECT row_number() OVER (
           ORDER BY provider_name ASC NULLS LAST,
                    coalesce(list_position(['bicycle', 'scooter', 'moped', 'car'], vehicle_type), 5),
                    s_us ASC NULLS LAST, e_us ASC NULLS LAST, device_id ASC NULLS LAST, start_reason ASC NULLS LAST
       ) AS position,
       provider_name, vehicle_type, make_timestamp(s_us) AS start_time, make_timestamp(e_us) AS end_time, device_id
FROM windows
"""


# Stored status changes breaking a rule of the table: NOT NULL columns, enumerations (a null
# propulsion element counts as outside its list), lower-case UUID text, and repeated keys.
_NOT_NULL = ["provider_id", "provider_name", "device_id", "vehicle_id", "vehicle_type", "propulsion_type", "event_type",
             "event_type_reason", "event_time", "event_location", "sequence_id"]
_UUID = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"
CHECK_STATUS_CHANGE_CONSTRAINTS_SQL = "SELECT DISTINCT sequence_id, rule FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT sequence_id, 'null:{c}' AS rule FROM status_changes WHERE {c} IS NULL" for c in _NOT_NULL]
    + [
        "SELECT sequence_id, 'enum:vehicle_type' FROM status_changes WHERE vehicle_type NOT IN ('bicycle', 'scooter', 'moped', 'car')",
        "SELECT sequence_id, 'enum:event_type' FROM status_changes WHERE event_type NOT IN ('available', 'reserved', 'unavailable', 'removed')",
        "SELECT sequence_id, 'enum:event_type_reason' FROM status_changes WHERE event_type_reason NOT IN ('service_start', "
        "'user_drop_off', 'rebalance_drop_off', 'maintenance_drop_off', 'user_pick_up', 'service_end', 'rebalance_pick_up', "
        "'low_battery', 'maintenance', 'maintenance_pick_up')",
        "SELECT sequence_id, 'enum:propulsion_type' FROM status_changes WHERE len(list_filter(propulsion_type, lambda e: "
        "e IS NULL OR e NOT IN ('human', 'electric_assist', 'electric', 'combustion'))) > 0",
    ]
    + [f"SELECT sequence_id, 'uuid:{c}' FROM status_changes WHERE NOT regexp_matches({c}, {_UUID})" for c in
       ("provider_id", "device_id", "associated_trip")]
    + [
        "SELECT sequence_id, 'key' FROM (SELECT sequence_id, count(*) OVER (PARTITION BY provider_id, lower(device_id), "
        "event_type, event_type_reason, event_time) AS n FROM status_changes) WHERE n > 1"
    ]
) + "\n)\n"


# Feed record rules. Field kinds per feed: text, integer, number, object or array of text.
_FLEET_KINDS = [("provider_id", "str"), ("provider_name", "str"), ("device_id", "str"), ("vehicle_id", "str"),
                ("vehicle_type", "str"), ("propulsion_type", "arr")]
_RECORD_KINDS = {
    "status_changes": _FLEET_KINDS + [
        ("event_type", "str"), ("event_type_reason", "str"), ("event_time", "int"), ("publication_time", "int"),
        ("event_location", "obj"), ("battery_pct", "num"), ("associated_trip", "str"), ("associated_ticket", "str")],
    "trips": _FLEET_KINDS + [
        ("trip_id", "str"), ("trip_duration", "int"), ("trip_distance", "int"), ("route", "obj"), ("accuracy", "int"),
        ("start_time", "int"), ("end_time", "int"), ("parking_verification_url", "str"), ("standard_cost", "int"),
        ("actual_cost", "int"), ("currency", "str"), ("publication_time", "int")],
}
_RECORD_REQUIRED = {
    "status_changes": [f for f, _ in _FLEET_KINDS] + ["event_type", "event_type_reason", "event_time", "event_location"],
    "trips": [f for f, _ in _FLEET_KINDS] + ["trip_id", "trip_duration", "trip_distance", "route", "accuracy", "start_time", "end_time"],
}
_RECORD_ENUMS = {
    "vehicle_type": ["bicycle", "scooter", "moped", "car"],
    "event_type": ["available", "reserved", "unavailable", "removed"],
    "event_type_reason": ["service_start", "user_drop_off", "rebalance_drop_off", "maintenance_drop_off", "user_pick_up",
                          "service_end", "rebalance_pick_up", "low_battery", "maintenance", "maintenance_pick_up"],
}
_UUID_ANY_CASE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"


def _record_codes(feed: str) -> str:
    def jt(f: str) -> str:
        return f"json_type(rec, '$.{f}')"

    def kind_ok(f: str, kind: str) -> str:
        return {
            "str": f"{jt(f)} = 'VARCHAR'",
            "int": f"{jt(f)} IN ('BIGINT', 'UBIGINT')",
            "num": f"{jt(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
            "obj": f"{jt(f)} = 'OBJECT'",
            "arr": f"({jt(f)} = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(rec, '$.{f}') AS JSON[]), "
                   f"lambda e: json_type(e) = 'VARCHAR')), true))",
        }[kind]

    codes = []
    for f, kind in _RECORD_KINDS[feed]:
        present = f"({jt(f)} IS NOT NULL AND {jt(f)} <> 'NULL')"
        text = f"json_extract_string(rec, '$.{f}')"
        if f in _RECORD_REQUIRED[feed]:
            codes.append(f"CASE WHEN NOT {present} THEN 'missing:{f}' END")
        codes.append(f"CASE WHEN {present} AND NOT {kind_ok(f, kind)} THEN 'type:{f}' END")
        if f in ("provider_id", "device_id", "trip_id", "associated_trip"):
            codes.append(f"CASE WHEN {jt(f)} = 'VARCHAR' AND NOT regexp_matches({text}, {_UUID_ANY_CASE}) THEN 'uuid:{f}' END")
        if f in _RECORD_ENUMS:
            values = ", ".join(f"'{v}'" for v in _RECORD_ENUMS[f])
            codes.append(f"CASE WHEN {jt(f)} = 'VARCHAR' AND {text} NOT IN ({values}) THEN 'enum:{f}' END")
        if f == "propulsion_type":
            codes.append(
                f"CASE WHEN {kind_ok(f, kind)} AND len(list_filter(CAST(json_extract(rec, '$.{f}') AS VARCHAR[]), lambda e: e IS NULL OR "
                f"e NOT IN ('human', 'electric_assist', 'electric', 'combustion'))) > 0 THEN 'enum:propulsion_type' END"
            )
    if feed == "status_changes":
        codes.append(
            "CASE WHEN json_extract_string(rec, '$.event_type_reason') IN ('user_pick_up', 'user_drop_off') "
            "AND (json_type(rec, '$.associated_trip') IS NULL OR json_type(rec, '$.associated_trip') = 'NULL') "
            "THEN 'missing:associated_trip' END"
        )
    allowed = ", ".join(f"'{f}'" for f, _ in _RECORD_KINDS[feed])
    extras = f"list_transform(list_filter(json_keys(rec), lambda k: NOT list_contains([{allowed}], k)), lambda k: 'extra:' || k)"
    return f"list_concat([{', '.join(codes)}], {extras})"




def _records(pages: str, page_ok: str) -> str:
    """CTEs with the records of ``pages`` and what becomes of them; ``page_ok`` tests a page's version."""
    return f"""
WITH parsed AS (
    SELECT page_id, provider_id, feed,
           coalesce(json_extract_string(body, '$.version'), '') AS version,
           json_extract(body, '$.data.' || feed) AS data
    FROM {pages} WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
pages AS (
    SELECT page_id, provider_id, feed, {page_ok} AND json_type(data) = 'ARRAY' AS page_ok,
           CASE WHEN json_type(data) = 'ARRAY' THEN CAST(data AS JSON[]) END AS recs
    FROM parsed
),
records AS (
    SELECT p.page_id, p.provider_id, p.feed, p.page_ok, (i - 1)::INTEGER AS position, p.recs[i] AS rec
    FROM pages p, range(1, len(p.recs) + 1) AS r(i)
),
checked AS (
    SELECT page_id, provider_id, feed, page_ok, position,
           CASE WHEN json_type(rec) <> 'OBJECT' THEN ['type:record']
                ELSE list_sort(list_distinct(list_filter(
                    CASE feed WHEN 'trips' THEN {_record_codes("trips")}
                              ELSE {_record_codes("status_changes")} END, lambda c: c IS NOT NULL)))
           END AS errors
    FROM records
),
outcomes AS (
    SELECT *, CASE WHEN NOT page_ok THEN 'page_failed'
                   WHEN len(list_filter(errors, lambda c: NOT (c LIKE 'extra:%' OR c = 'missing:associated_trip'))) > 0 THEN 'removed'
                   ELSE 'kept' END AS outcome
    FROM checked
)"""


_RECORDS = _records("feed_pages", "version = '0.3.2'")

RECORD_ERRORS_SQL = _RECORDS + """
SELECT page_id, position, errors FROM outcomes
"""

SPLIT_VALID_RECORDS_SQL = _RECORDS + """
SELECT page_id, position, outcome, page_ok FROM outcomes
"""

# Per operator and feed: every page of the table (an unreadable body is a failed page with no
# records); an empty page fails too.
VALIDATE_FEEDS_SQL = _RECORDS + """,
per_page AS (
    SELECT f.page_id, f.provider_id, f.feed,
           NOT coalesce(p.page_ok, false) OR coalesce(len(p.recs), 0) = 0 AS failed,
           (SELECT count(*) FROM outcomes o WHERE o.page_id = f.page_id) AS seen,
           (SELECT count(*) FROM outcomes o WHERE o.page_id = f.page_id AND o.outcome = 'kept') AS passed,
           (SELECT count(*) FROM outcomes o WHERE o.page_id = f.page_id AND o.outcome = 'removed') AS removed
    FROM feed_pages f LEFT JOIN pages p USING (page_id)
)
SELECT provider_id, feed, sum(seen)::BIGINT AS seen, sum(passed)::BIGINT AS passed, sum(removed)::BIGINT AS removed,
       count(*) FILTER (WHERE failed)::BIGINT AS failed_pages,
       count(*) FILTER (WHERE failed) = 0 AND sum(removed) = 0 AS ok
FROM per_page GROUP BY ALL
"""


# Kept status-change records typed by name, the batch (one per key, latest page and position
# winning), stored rows reduced to one per key, and the largest stored load-order id.
_STATUS_KEY_MATCH = """s.provider_id IS NOT DISTINCT FROM b.provider_id AND lower(s.device_id) IS NOT DISTINCT FROM lower(b.device_id)
      AND s.event_type IS NOT DISTINCT FROM b.event_type AND s.event_type_reason IS NOT DISTINCT FROM b.event_type_reason
      AND s.event_time IS NOT DISTINCT FROM b.event_time"""

_LOAD = _RECORDS + f""",
kept AS (
    SELECT o.page_id, o.position, r.rec
    FROM outcomes o JOIN records r USING (page_id, position)
    WHERE o.outcome = 'kept' AND o.feed = 'status_changes'
),
typed AS (
    SELECT page_id, position,
           json_extract_string(rec, '$.provider_id') AS provider_id, json_extract_string(rec, '$.device_id') AS device_id,
           json_extract_string(rec, '$.vehicle_id') AS vehicle_id, json_extract_string(rec, '$.event_type') AS event_type,
           json_extract_string(rec, '$.event_type_reason') AS event_type_reason,
           make_timestamp({_epoch_us("rec", "$.event_time")})::TIMESTAMPTZ AS event_time,
           CAST(json_extract(rec, '$.battery_pct') AS DOUBLE) AS battery_pct,
           json_extract_string(rec, '$.associated_trip') AS associated_trip
    FROM kept
),
batch AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY provider_id, lower(device_id), event_type, event_type_reason, event_time
                               ORDER BY page_id DESC, position DESC) = 1
),
stored_max AS (SELECT coalesce(max(sequence_id), 0) AS m FROM status_changes),
reduced AS (
    SELECT * FROM status_changes
    QUALIFY row_number() OVER (PARTITION BY provider_id, lower(device_id), event_type, event_type_reason, event_time
                               ORDER BY sequence_id DESC, battery_pct DESC NULLS LAST) = 1
)"""

ASSIGN_SEQUENCE_IDS_SQL = """
WITH """ + _LOAD.split("WITH ", 1)[1] + """
SELECT page_id, position, m + row_number() OVER (ORDER BY page_id, position) AS sequence_id FROM kept, stored_max
"""

INSERT_NEW_STATUS_CHANGES_SQL = _LOAD + f""",
new AS (SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM status_changes s WHERE {_STATUS_KEY_MATCH}))
SELECT provider_id, device_id, event_type, event_type_reason, event_time, battery_pct, vehicle_id, sequence_id FROM status_changes
UNION ALL
SELECT provider_id, lower(device_id), event_type, event_type_reason, event_time, battery_pct, vehicle_id,
       m + row_number() OVER (ORDER BY page_id, position)
FROM new, stored_max
"""


def _merged_status_changes(battery: str, trip: str) -> str:
    return _LOAD + f"""
SELECT coalesce(s.provider_id, b.provider_id) AS provider_id, coalesce(lower(s.device_id), lower(b.device_id)) AS device_id,
       coalesce(s.event_type, b.event_type) AS event_type, coalesce(s.event_type_reason, b.event_type_reason) AS event_type_reason,
       coalesce(s.event_time, b.event_time) AS event_time,
       CASE WHEN s.sequence_id IS NOT NULL AND b.page_id IS NOT NULL THEN {battery}
            WHEN b.page_id IS NOT NULL THEN b.battery_pct ELSE s.battery_pct END AS battery_pct,
       CASE WHEN s.sequence_id IS NOT NULL THEN s.vehicle_id ELSE b.vehicle_id END AS vehicle_id,
       CASE WHEN s.sequence_id IS NOT NULL AND b.page_id IS NOT NULL THEN {trip}
            WHEN b.page_id IS NOT NULL THEN b.associated_trip ELSE s.associated_trip END AS associated_trip
FROM reduced s FULL OUTER JOIN batch b ON {_STATUS_KEY_MATCH}
"""


# Default update: the incoming battery and trip replace the stored ones, nulls included.
UPSERT_STATUS_CHANGES_SQL = _merged_status_changes("b.battery_pct", "b.associated_trip")
# User actions: the larger battery (null only when both are), the incoming trip when present.
UPSERT_CUSTOM_ACTIONS_SQL = f"""
SELECT provider_id, device_id, event_type, event_type_reason, event_time, battery_pct, associated_trip
FROM ({_merged_status_changes("greatest(s.battery_pct, b.battery_pct)", "coalesce(b.associated_trip, s.associated_trip)")})
"""


def _latest_records(time: str | None, key: str) -> str:
    """CTEs ``kept`` and ``batch``: the kept records, and of each key the one on the last page."""
    when = f", make_timestamp({_epoch_us('rec', '$.' + time)})::TIMESTAMPTZ AS {time}" if time else ""
    ids = ", ".join(f"lower(json_extract_string(rec, '$.{c}')) AS {c}" for c in ("provider_id", "device_id", "trip_id"))
    return f""",
kept AS (
    SELECT o.page_id, o.position, r.rec, {ids}, json_extract_string(rec, '$.event_type') AS event_type,
           json_extract_string(rec, '$.event_type_reason') AS event_type_reason{when}
    FROM outcomes o JOIN records r USING (page_id, position) WHERE o.outcome = 'kept'
),
batch AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY page_id DESC, position DESC) = 1)"""


# Of rows with one key and load-order id, the one with the largest values in this order counts.
_EVENT_VALUES = ["provider_name", "vehicle_id", "vehicle_type", "propulsion_type", "publication_time", "event_location", "battery_pct",
                 "associated_trip", "associated_ticket"]

# Pages of the events feed from version 0.4.0 on, merged into one stored row per key.
INGEST_EVENT_PAGES_SQL = (
    _records("(SELECT * FROM newer_feed_pages WHERE feed = 'events')", "list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INTEGER)) >= [0, 4, 0]")
    + _latest_records("event_time", "provider_id, device_id, event_type, event_type_reason, event_time")
    + f""",
stored AS (
    SELECT * REPLACE (lower(provider_id) AS provider_id, lower(device_id) AS device_id) FROM status_changes
    QUALIFY row_number() OVER (PARTITION BY lower(provider_id), lower(device_id), event_type, event_type_reason, event_time
                               ORDER BY sequence_id DESC, {", ".join(f"{c} DESC NULLS LAST" for c in _EVENT_VALUES)}) = 1
)
SELECT provider_id, device_id, event_type, event_type_reason, event_time,
       CASE WHEN s.sequence_id IS NULL THEN json_extract_string(rec, '$.vehicle_id') ELSE s.vehicle_id END AS vehicle_id,
       CASE WHEN s.sequence_id IS NULL THEN make_timestamp({_epoch_us("rec", "$.publication_time")})::TIMESTAMPTZ ELSE s.publication_time END AS publication_time,
       CASE WHEN page_id IS NULL THEN s.battery_pct ELSE CAST(json_extract(rec, '$.battery_pct') AS DOUBLE) END AS battery_pct,
       lower(CASE WHEN page_id IS NULL THEN s.associated_trip ELSE json_extract_string(rec, '$.associated_trip') END) AS associated_trip,
       CASE WHEN page_id IS NULL THEN s.associated_ticket ELSE json_extract_string(rec, '$.associated_ticket') END AS associated_ticket
FROM stored s FULL JOIN batch b USING (provider_id, device_id, event_type, event_type_reason, event_time)
"""
)

# Trip records merged into one stored trip per provider and trip id.
UPSERT_TRIPS_SQL = (
    _records("(SELECT * FROM newer_feed_pages WHERE feed = 'trips')", "version = '0.3.2'")
    + _latest_records(None, "provider_id, trip_id")
    + f""",
stored AS (
    SELECT * REPLACE (lower(provider_id) AS provider_id, lower(trip_id) AS trip_id) FROM trips
    QUALIFY row_number() OVER (PARTITION BY lower(provider_id), lower(trip_id) ORDER BY sequence_id DESC) = 1
)
SELECT provider_id, trip_id,
       CASE WHEN page_id IS NULL THEN s.trip_duration ELSE CAST(json_extract(rec, '$.trip_duration') AS INTEGER) END AS trip_duration,
       CASE WHEN page_id IS NULL THEN s.actual_cost ELSE CAST(json_extract(rec, '$.actual_cost') AS INTEGER) END AS actual_cost,
       CASE WHEN page_id IS NULL THEN s.standard_cost ELSE CAST(json_extract(rec, '$.standard_cost') AS INTEGER) END AS standard_cost,
       CASE WHEN page_id IS NULL THEN s.currency ELSE coalesce(json_extract_string(rec, '$.currency'), 'USD') END AS currency,
       CASE WHEN page_id IS NULL THEN s.end_time ELSE make_timestamp({_epoch_us("rec", "$.end_time")})::TIMESTAMPTZ END AS end_time
FROM stored s FULL JOIN batch b USING (provider_id, trip_id)
"""
)

# Typed page records: every record of a parsable page under its feed's key, whatever the
# version; a value of the wrong JSON type becomes null, text is copied as it is.
def _typed(f: str, kind: str) -> str:
    t = f"json_type(rec, '$.{f}')"
    if kind == "str":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(rec, '$.{f}') END"
    if kind == "int":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(rec, '$.{f}') AS INTEGER) END"
    if kind == "num":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(rec, '$.{f}') AS DOUBLE) END"
    if kind == "time":
        return f"make_timestamp({_epoch_us('rec', '$.' + f)})"
    raise ValueError(kind)


_PAGE_RECORDS = _RECORDS.split(",\nchecked AS", 1)[0]

PARSE_STATUS_CHANGE_PAGES_SQL = _PAGE_RECORDS + f"""
SELECT page_id, position, {_typed("provider_id", "str")} AS provider_id, {_typed("device_id", "str")} AS device_id,
       {_typed("vehicle_type", "str")} AS vehicle_type, {_typed("event_type", "str")} AS event_type,
       {_typed("event_type_reason", "str")} AS event_type_reason, {_typed("event_time", "time")} AS event_time,
       {_typed("battery_pct", "num")} AS battery_pct, {_typed("associated_trip", "str")} AS associated_trip
FROM records WHERE feed = 'status_changes' AND json_type(rec) = 'OBJECT'
"""

PARSE_TRIP_PAGES_SQL = _PAGE_RECORDS + f"""
SELECT page_id, position, {_typed("provider_id", "str")} AS provider_id, {_typed("trip_id", "str")} AS trip_id,
       {_typed("trip_duration", "int")} AS trip_duration, {_typed("trip_distance", "int")} AS trip_distance,
       {_typed("start_time", "time")} AS start_time, {_typed("end_time", "time")} AS end_time,
       {_typed("actual_cost", "int")} AS actual_cost, coalesce({_typed("currency", "str")}, 'USD') AS currency
FROM records WHERE feed = 'trips' AND json_type(rec) = 'OBJECT'
"""

# Successive timed points of each trip, and the great-circle distance between them.
AUDIT_TRIP_DISTANCES_SQL = _ROUTES + """,
steps AS (
    SELECT provider_id, trip_id, radians(lat) AS y, radians(lon) AS x, lag(radians(lat)) OVER w AS y0, lag(radians(lon)) OVER w AS x0
    FROM route_pts WHERE ts_us IS NOT NULL WINDOW w AS (PARTITION BY provider_id, trip_id ORDER BY ts_us, lon, lat)
),
paths AS (
    SELECT provider_id, trip_id, count(*)::INTEGER AS timed_points,
           CASE WHEN count(*) > 1 THEN sum(2 * 6371000 * asin(sqrt(pow(sin((y - y0) / 2), 2) + cos(y) * cos(y0) * pow(sin((x - x0) / 2), 2)))) END AS route_distance
    FROM steps GROUP BY ALL
)
SELECT provider_id, trip_id, trip_distance, coalesce(timed_points, 0) AS timed_points, route_distance
FROM latest_trips LEFT JOIN paths USING (provider_id, trip_id)
"""

_FLOW_CELLS = ["start_x", "start_y", "end_x", "end_y"]


def _flows() -> str:
    """One pair of CTEs a cell size: the flows published, and what is left for the next size."""
    parts, before = [], "flow_0"
    for size in (1, 2, 4, 8):
        cells = ", ".join(f"(floor({c} / {size}.0) * {size})::INTEGER AS {c}" for c in _FLOW_CELLS)
        parts.append(f"flow_{size} AS (SELECT {cells}, sum(trips)::BIGINT AS trips FROM {before} WHERE trips < {5 if size > 1 else 1 << 60} GROUP BY ALL)")
        before = f"flow_{size}"
    published = " UNION ALL ".join(f"SELECT {size} AS cell_size, * FROM flow_{size} WHERE trips >= 5" for size in (1, 2, 4, 8))
    return ",\n".join(parts) + f",\npublished AS ({published})"


PUBLISH_TRIP_FLOWS_SQL = _ROUTES + f""",
flow_0 AS (
    SELECT {", ".join(f"floor(CAST({p}[{k}] AS DECIMAL(20, 12)) * 100)::INTEGER AS {c}" for c, (p, k) in zip(_FLOW_CELLS, [("first_city_point", 1), ("first_city_point", 2), ("last_city_point", 1), ("last_city_point", 2)], strict=True))},
           count(*) AS trips
    FROM city_trips WHERE first_city_point IS NOT NULL GROUP BY ALL
),
{_flows()}
SELECT * FROM published
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, n FROM (SELECT (SELECT count(*) FROM city_trips) - coalesce(sum(trips), 0)::BIGINT AS n FROM published) WHERE n > 0
"""

# Idle windows in each zone, cut at local midnights.
DAILY_ZONE_PARKING_SQL = _IN_CITY + _TIMELINE + """,
idle_pts AS (SELECT event_location[1] AS lon, event_location[2] AS lat FROM idle),""" + _inside("idle_pts", "downtown").lstrip("\n") + "," + _inside("idle_pts", "no_parking") + """,
stays AS (
    SELECT zone_name, i.* REPLACE (least(coalesce(end_time, TIMESTAMPTZ '2025-04-01 07:00:00+00'), TIMESTAMPTZ '2025-04-01 07:00:00+00') AS end_time)
    FROM idle i JOIN (
        SELECT 'city' AS zone_name, lon, lat FROM (SELECT DISTINCT lon, lat FROM idle_pts)
        UNION ALL SELECT 'downtown', lon, lat FROM downtown_flags WHERE inside
        UNION ALL SELECT 'no_parking', lon, lat FROM no_parking_flags WHERE inside
    ) z ON z.lon = i.event_location[1] AND z.lat = i.event_location[2]
),
days AS (
    SELECT d AS day, timezone('America/Los_Angeles', d) AS s, timezone('America/Los_Angeles', d + INTERVAL 1 DAY) AS e
    FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) AS g(d)
),
cut AS (
    SELECT zone_name, provider_name, vehicle_type, day, start_time >= s AS began, epoch_us(least(end_time, e)) - epoch_us(greatest(start_time, s)) AS us
    FROM stays JOIN days ON start_time < e AND end_time >= s
)
SELECT zone_name, provider_name, vehicle_type, day, count(*) FILTER (WHERE began) AS arrivals, sum(us) / 3600000000.0 AS vehicle_hours
FROM cut WHERE began OR us > 0 GROUP BY ALL
"""

REFERENCE_SQL = {
    "audit_trip_distances": AUDIT_TRIP_DISTANCES_SQL,
    "publish_trip_flows": PUBLISH_TRIP_FLOWS_SQL,
    "daily_zone_parking": DAILY_ZONE_PARKING_SQL,
    "in_city_status_changes": IN_CITY_STATUS_CHANGES_SQL,
    "sequence_events": SEQUENCE_EVENTS_SQL,
    "device_timeline": DEVICE_TIMELINE_SQL,
    "idle_windows": IDLE_WINDOWS_SQL,
    "route_summary": ROUTE_SUMMARY_SQL,
    "city_trips": CITY_TRIPS_SQL,
    "availability_windows": AVAILABILITY_WINDOWS_SQL,
    "daily_availability": DAILY_AVAILABILITY_SQL,
    "deployments_daily": DEPLOYMENTS_DAILY_SQL,
    "dedupe_status_changes": DEDUPE_STATUS_CHANGES_SQL,
    "overlapping_windows": OVERLAPPING_WINDOWS_SQL,
    "overlapping_windows_cutoff": OVERLAPPING_WINDOWS_CUTOFF_SQL,
    "query_availability": QUERY_AVAILABILITY_SQL,
    "filter_fleet": FILTER_FLEET_SQL,
    "windows_by_day": WINDOWS_BY_DAY_SQL,
    "average_availability": AVERAGE_AVAILABILITY_SQL,
    "count_where_availability": COUNT_WHERE_AVAILABILITY_SQL,
    "cutoff_sweep": CUTOFF_SWEEP_SQL,
    "query_trips": QUERY_TRIPS_SQL,
    "city_status_changes": CITY_STATUS_CHANGES_SQL,
    "deployments": DEPLOYMENTS_SQL,
    "trip_windows": TRIP_WINDOWS_SQL,
    "upgrade_legacy_status_changes": UPGRADE_LEGACY_STATUS_CHANGES_SQL,
    "read_zones": READ_ZONES_SQL,
    "feature_points": FEATURE_POINTS_SQL,
    "epoch_timestamps": EPOCH_TIMESTAMPS_SQL,
    "local_event_times": LOCAL_EVENT_TIMES_SQL,
    "time_range_completion": TIME_RANGE_COMPLETION_SQL,
    "resolve_providers": RESOLVE_PROVIDERS_SQL,
    "concurrency_partition": CONCURRENCY_PARTITION_SQL,
    "partition_stats": PARTITION_STATS_SQL,
    "daily_availability_local": DAILY_AVAILABILITY_LOCAL_SQL,
    "order_availability_windows": ORDER_AVAILABILITY_WINDOWS_SQL,
    "check_status_change_constraints": CHECK_STATUS_CHANGE_CONSTRAINTS_SQL,
    "record_errors": RECORD_ERRORS_SQL,
    "split_valid_records": SPLIT_VALID_RECORDS_SQL,
    "validate_feeds": VALIDATE_FEEDS_SQL,
    "assign_sequence_ids": ASSIGN_SEQUENCE_IDS_SQL,
    "insert_new_status_changes": INSERT_NEW_STATUS_CHANGES_SQL,
    "upsert_status_changes": UPSERT_STATUS_CHANGES_SQL,
    "upsert_trips": UPSERT_TRIPS_SQL,
    "upsert_custom_actions": UPSERT_CUSTOM_ACTIONS_SQL,
    "parse_status_change_pages": PARSE_STATUS_CHANGE_PAGES_SQL,
    "parse_trip_pages": PARSE_TRIP_PAGES_SQL,
}
