"""Reference SQL for the queries, written for DuckDB over the same tables.

Each constant states in plain SQL what one query returns, by a different
method from the Spark plan (``lag`` and running sums for sessions, row ranks
for landings, correlated lookups), so tests can compare the two. Tables are
views named ``messages``, ``state_vectors``, ``airports`` and ``flight_data``.
Times are compared as UTC timestamps.
"""

# Distinct archive reports with event time in microseconds and UTC timestamp.
REPORTS_CTE = """
reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_seq, pos ORDER BY ingest_ts) AS rn FROM state_vectors
  ) WHERE rn = 1
),
timed AS (
  SELECT *,
         coalesce(CAST(trunc(last_contact * 1000) AS BIGINT) * 1000, epoch_us(ingest_ts)) AS t_us
  FROM reports
),
gapped AS (
  SELECT *,
         CASE WHEN lag(t_us) OVER w IS NULL OR t_us - lag(t_us) OVER w > 180000000 THEN 1 ELSE 0 END AS is_new
  FROM timed
  WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM gapped
),
sessioned AS (
  SELECT *, min(t_us) OVER (PARTITION BY icao24, sid) AS start_us,
         make_timestamp(t_us) AS event_time
  FROM numbered
)
"""

# Landings of each session, event-time order and arrival order.
LANDINGS_CTE = """
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY icao24, sid ORDER BY t_us, msg_seq, pos) AS rn_t,
         row_number() OVER (PARTITION BY icao24, sid ORDER BY msg_seq, pos) AS rn_a
  FROM sessioned
),
flagged AS (
  SELECT *,
         min(CASE WHEN NOT on_ground THEN rn_t END) OVER (PARTITION BY icao24, sid) AS air_t,
         min(CASE WHEN NOT on_ground THEN rn_a END) OVER (PARTITION BY icao24, sid) AS air_a
  FROM ranked
),
landing_t AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN on_ground AND rn_t > air_t THEN rn_t END) OVER (PARTITION BY icao24, sid) AS land_rn
    FROM flagged
  ) WHERE rn_t = land_rn
),
landing_a AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN on_ground AND rn_a > air_a THEN rn_a END) OVER (PARTITION BY icao24, sid) AS land_rn
    FROM flagged
  ) WHERE rn_a = land_rn
)
"""

CELLS_CTE = """
airport_cells AS (
  SELECT id,
         CAST(trunc(CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) * 10) AS INT) AS lat_cell,
         CAST(trunc(CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) * 10) AS INT) AS lon_cell
  FROM airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
chosen AS (
  SELECT lat_cell, lon_cell, min(id) AS airport_id, count(*) AS n_airports FROM airport_cells GROUP BY 1, 2
)
"""

EVENT_TIME_ASSIGN_SQL = f"""
WITH {REPORTS_CTE}
SELECT msg_seq, pos, icao24, make_timestamp(t_us) AS event_time FROM timed
"""

AIRCRAFT_SESSIONS_SQL = f"""
WITH {REPORTS_CTE}
SELECT icao24, make_timestamp(min(t_us)) AS session_start,
       make_timestamp(max(t_us) + 180000000) AS session_end, count(*) AS n_reports
FROM sessioned GROUP BY icao24, sid
"""

LANDING_DETECT_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT icao24, make_timestamp(start_us) AS session_start, event_time, msg_seq, pos, callsign,
       latitude, longitude, last_contact
FROM landing_t
"""

LANDING_DETECT_ARRIVAL_ORDER_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT icao24, make_timestamp(start_us) AS session_start, event_time, msg_seq, pos, callsign,
       latitude, longitude, last_contact
FROM landing_a
"""

GEO_CELL_TRUNC_SQL = """
SELECT id,
       CAST(trunc(CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) * 10) AS INT) AS lat_cell,
       CAST(trunc(CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) * 10) AS INT) AS lon_cell
FROM airports
"""

AIRPORT_PER_CELL_SQL = f"""
WITH {CELLS_CTE}
SELECT lat_cell, lon_cell, airport_id, n_airports FROM chosen
"""

AIRPORT_LOOKUP_JOIN_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}
SELECT l.icao24, make_timestamp(l.start_us) AS session_start, l.latitude, l.longitude,
       (SELECT c.airport_id FROM chosen c
         WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', l.latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', l.longitude) AS DECIMAL(38,18)) * 10) AS INT)
       ) AS airport_id
FROM landing_t l
"""

ARRIVAL_ROW_PROJECTION_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE},
looked AS (
  SELECT l.*, (SELECT c.airport_id FROM chosen c
         WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', l.latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', l.longitude) AS DECIMAL(38,18)) * 10) AS INT)
       ) AS aid
  FROM landing_t l
)
SELECT icao24, callsign, CAST(NULL AS VARCHAR) AS category, origin_country,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude, last_contact,
       coalesce(aid, -1) AS airport_id
FROM looked
"""

ENRICHED_PROJECTION_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}
SELECT icao24, callsign, origin_country, last_position_update, last_contact, longitude, latitude,
       baro_altitude, on_ground, velocity, heading, vertical_rate,
       (SELECT c.airport_id FROM chosen c
         WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', l.latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', l.longitude) AS DECIMAL(38,18)) * 10) AS INT)
       ) AS airport_id
FROM landing_t l
"""

ARRIVAL_CONSTRAINTS_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT icao24, event_time,
       CASE WHEN icao24 IS NULL OR length(icao24) > 6 THEN 'icao24'
            WHEN length(callsign) > 10 THEN 'callsign'
            WHEN length(origin_country) > 50 THEN 'origin_country' END AS reason
FROM landing_t
WHERE icao24 IS NULL OR length(icao24) > 6 OR length(callsign) > 10 OR length(origin_country) > 50
"""

SENSOR_SERIAL_SET_SQL = f"""
WITH {REPORTS_CTE}
SELECT msg_seq, pos,
       CASE WHEN len(list_filter(serials, lambda x: x IS NOT NULL)) > 0
            THEN list_sort(list_distinct(list_filter(serials, lambda x: x IS NOT NULL))) END AS serial_set
FROM reports
"""

SERIALS_TO_CATEGORY_SQL = f"""
WITH {REPORTS_CTE}
SELECT msg_seq, pos,
       CASE WHEN len(list_filter(serials, lambda x: x IS NOT NULL)) > 0
            THEN '[' || array_to_string(list_sort(list_distinct(list_filter(serials, lambda x: x IS NOT NULL))), ', ') || ']'
       END AS category
FROM reports
"""

ROUTING_KEY_FILTER_SQL = """
SELECT msg_seq, routing_key, published_at, ingest_ts, body FROM messages
WHERE routing_key = 'state-vectors' OR starts_with(routing_key, 'state-vectors.')
"""

MESSAGE_TTL_FILTER_SQL = """
SELECT msg_seq, routing_key, published_at, ingest_ts, body FROM messages
WHERE published_at IS NULL OR epoch_us(ingest_ts) - epoch_us(published_at) <= 3600000000
"""

FLIGHT_DATA_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, callsign, category, origin_country, latitude, longitude, last_contact, airport_id
    ORDER BY id) AS rn
  FROM flight_data
) WHERE rn = 1
"""

# Successive reports per aircraft (all sessions), for gap and pair analyses.
PAIRS_CTE = """
paired AS (
  SELECT *, lag(t_us) OVER w AS prev_t, lag(on_ground) OVER w AS prev_ground,
         lag(sid) OVER w AS prev_sid
  FROM sessioned
  WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
)
"""

SESSION_SUMMARY_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT s.icao24, make_timestamp(min(s.t_us)) AS session_start, make_timestamp(max(s.t_us) + 180000000) AS session_end,
       count(*) AS n_reports, count(*) FILTER (WHERE s.on_ground) AS n_ground,
       count(*) FILTER (WHERE NOT s.on_ground) AS n_airborne, max(s.baro_altitude) AS max_baro_altitude,
       bool_or(l.icao24 IS NOT NULL) AS landed
FROM sessioned s LEFT JOIN landing_t l ON s.icao24 = l.icao24 AND s.sid = l.sid AND s.msg_seq = l.msg_seq AND s.pos = l.pos
GROUP BY s.icao24, s.sid
"""

AIRCRAFT_ACTIVITY_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT s.icao24, count(*) AS n_reports, count(DISTINCT s.sid) AS n_sessions,
       (SELECT count(*) FROM landing_t l WHERE l.icao24 = s.icao24) AS n_landings,
       make_timestamp(min(s.t_us)) AS first_seen, make_timestamp(max(s.t_us)) AS last_seen
FROM sessioned s GROUP BY s.icao24
"""

LOOKED_UP_LANDINGS_CTE = """
looked AS (
  SELECT l.*, (SELECT c.airport_id FROM chosen c
         WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', l.latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', l.longitude) AS DECIMAL(38,18)) * 10) AS INT)
       ) AS aid
  FROM landing_t l
)
"""

ARRIVALS_PER_AIRPORT_DAY_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}, {LOOKED_UP_LANDINGS_CTE}
SELECT coalesce(aid, -1) AS airport_id, CAST(event_time AS DATE) AS day, count(*) AS n_landings,
       count(DISTINCT icao24) AS n_aircraft
FROM looked GROUP BY 1, 2
"""

BUSIEST_AIRPORTS_TOP10_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}, {LOOKED_UP_LANDINGS_CTE},
counted AS (SELECT aid, count(*) AS n FROM looked WHERE aid IS NOT NULL GROUP BY aid),
top_airports AS (SELECT aid, n, row_number() OVER (ORDER BY n DESC, aid) AS rk FROM counted)
SELECT CAST(rk AS INT) AS rank, CAST(aid AS INT) AS airport_id, a.airport, a.iata, n AS n_landings
FROM top_airports t LEFT JOIN airports a ON a.id = t.aid WHERE rk <= 10
"""

LANDINGS_WITHOUT_AIRPORT_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}, {LOOKED_UP_LANDINGS_CTE}
SELECT CAST(trunc(CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) * 10) AS INT) AS lat_cell,
       CAST(trunc(CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) * 10) AS INT) AS lon_cell,
       count(*) AS n_landings, count(DISTINCT icao24) AS n_aircraft
FROM looked WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND aid IS NULL GROUP BY 1, 2
"""

AIRPORT_CELL_CONFLICTS_SQL = f"""
WITH {CELLS_CTE}
SELECT lat_cell, lon_cell, count(*) AS n_airports, list_sort(list(id)) AS airport_ids, min(id) AS chosen_id
FROM airport_cells GROUP BY 1, 2 HAVING count(*) >= 2
"""

COVERAGE_GAPS_SQL = f"""
WITH {REPORTS_CTE}, {PAIRS_CTE}
SELECT icao24, make_timestamp(prev_t) AS gap_start, event_time AS gap_end, (t_us - prev_t) / 1e6 AS gap_s,
       (NOT prev_ground AND NOT on_ground) AS airborne_both
FROM paired WHERE t_us - prev_t > 180000000 AND t_us - prev_t <= 3600000000
"""

TOUCH_AND_GO_COUNT_SQL = f"""
WITH {REPORTS_CTE}, {PAIRS_CTE}
SELECT icao24, make_timestamp(start_us) AS session_start, count(*) AS n_touchdowns,
       min(event_time) AS first_touchdown, max(event_time) AS last_touchdown
FROM paired WHERE on_ground AND prev_sid = sid AND NOT prev_ground
GROUP BY icao24, sid, start_us HAVING count(*) >= 2
"""

TAXI_IN_TIME_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE},
lift AS (
  SELECT l.icao24, l.sid, l.rn_t AS land_rn, l.t_us AS land_t,
         (SELECT min(r.rn_t) FROM ranked r WHERE r.icao24 = l.icao24 AND r.sid = l.sid AND r.rn_t > l.rn_t
            AND NOT r.on_ground) AS lift_rn, l.start_us
  FROM landing_t l
)
SELECT f.icao24, make_timestamp(f.start_us) AS session_start, make_timestamp(f.land_t) AS landing_time,
       count(*) AS n_ground_reports, (max(r.t_us) - f.land_t) / 1e6 AS taxi_in_s
FROM lift f JOIN ranked r ON r.icao24 = f.icao24 AND r.sid = f.sid AND r.rn_t >= f.land_rn
     AND (f.lift_rn IS NULL OR r.rn_t < f.lift_rn)
GROUP BY f.icao24, f.sid, f.start_us, f.land_t
"""

FLIGHT_DISTANCE_SQL = f"""
WITH {REPORTS_CTE},
pos AS (
  SELECT icao24, sid, start_us, latitude AS la, longitude AS lo,
         lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo
  FROM sessioned WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY icao24, sid ORDER BY t_us, msg_seq, pos)
),
legs AS (
  SELECT icao24, sid, count(*) AS n,
         coalesce(sum(CASE WHEN pla IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(la - pla) / 2), 2) + cos(radians(pla)) * cos(radians(la)) * pow(sin(radians(lo - plo) / 2), 2)))))
         END), 0) AS d
  FROM pos GROUP BY icao24, sid
),
sess AS (SELECT DISTINCT icao24, sid, start_us FROM sessioned)
SELECT s.icao24, make_timestamp(s.start_us) AS session_start, coalesce(l.n, 0) AS n_positions,
       coalesce(l.d, 0.0) AS distance_km
FROM sess s LEFT JOIN legs l ON s.icao24 = l.icao24 AND s.sid = l.sid
"""

ALTITUDE_PROFILE_LANDING_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}
SELECT CAST(ceil((l.t_us - s.t_us) / 60000000.0) AS INT) AS minute_before, count(*) AS n_reports,
       avg(s.baro_altitude) AS mean_baro_altitude
FROM landing_t l JOIN sessioned s ON s.icao24 = l.icao24 AND s.sid = l.sid
WHERE NOT s.on_ground AND s.t_us < l.t_us AND s.t_us >= l.t_us - 1800000000
GROUP BY 1
"""

REPORT_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY icao24, callsign, origin_country, last_position_update, last_contact, longitude, latitude,
                 baro_altitude, on_ground, velocity, heading, vertical_rate, serials, geo_altitude, squawk, spi,
                 position_source
    ORDER BY msg_seq, pos) AS rn
  FROM state_vectors
) WHERE rn = 1
"""

DUPLICATE_REPORT_STATS_SQL = f"""
WITH dedup AS ({REPORT_DEDUPE_SQL}),
distinct_rows AS (SELECT DISTINCT msg_seq, pos, CAST(ingest_ts AS DATE) AS d FROM state_vectors),
all_rows AS (SELECT CAST(ingest_ts AS DATE) AS d, count(*) AS n FROM state_vectors GROUP BY 1),
distinct_counts AS (SELECT d, count(*) AS n FROM distinct_rows GROUP BY d),
replays AS (
  SELECT d, count(*) AS n FROM distinct_rows x
  WHERE NOT EXISTS (SELECT 1 FROM dedup k WHERE k.msg_seq = x.msg_seq AND k.pos = x.pos) GROUP BY d
)
SELECT a.d AS ingest_date, a.n AS n_rows, a.n - c.n AS n_exact_copies, coalesce(r.n, 0) AS n_replays
FROM all_rows a JOIN distinct_counts c ON c.d = a.d LEFT JOIN replays r ON r.d = a.d
"""

CALLSIGN_CONSISTENCY_SQL = f"""
WITH {REPORTS_CTE},
cs AS (SELECT DISTINCT icao24, sid, start_us, upper(trim(callsign, ' ')) AS c FROM sessioned
       WHERE callsign IS NOT NULL AND length(trim(callsign, ' ')) > 0)
SELECT icao24, make_timestamp(start_us) AS session_start, count(*) AS n_callsigns, list_sort(list(c)) AS callsigns
FROM cs GROUP BY icao24, sid, start_us HAVING count(*) >= 2
"""

CALLSIGN_TOP20_SQL = f"""
WITH {REPORTS_CTE},
cs AS (SELECT DISTINCT icao24, sid, upper(trim(callsign, ' ')) AS c FROM sessioned
       WHERE callsign IS NOT NULL AND length(trim(callsign, ' ')) > 0),
counted AS (SELECT c, count(*) AS n FROM cs GROUP BY c),
ranked AS (SELECT c, n, row_number() OVER (ORDER BY n DESC, c COLLATE "C") AS rk FROM counted)
SELECT CAST(rk AS INT) AS rank, c AS callsign, n AS n_sessions FROM ranked WHERE rk <= 20
"""

SQUAWK_EMERGENCY_EVENTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT icao24, make_timestamp(start_us) AS session_start, squawk, min(event_time) AS first_time, count(*) AS n_reports
FROM sessioned WHERE squawk IN ('7500', '7600', '7700') GROUP BY icao24, sid, start_us, squawk
"""

ACTIVE_AIRCRAFT_PER_HOUR_SQL = f"""
WITH {REPORTS_CTE}
SELECT date_trunc('hour', make_timestamp(t_us)) AS hour_start, count(DISTINCT icao24) AS n_aircraft, count(*) AS n_reports
FROM timed GROUP BY 1
"""

TRAFFIC_DENSITY_GRID_SQL = f"""
WITH {REPORTS_CTE}
SELECT CAST(make_timestamp(t_us) AS DATE) AS day, CAST(floor(latitude) AS INT) AS lat_deg,
       CAST(floor(longitude) AS INT) AS lon_deg, count(*) AS n_reports, count(DISTINCT icao24) AS n_aircraft
FROM timed WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""

ORIGIN_COUNTRY_TRAFFIC_SQL = f"""
WITH {REPORTS_CTE}
SELECT origin_country, CAST(make_timestamp(t_us) AS DATE) AS day, count(DISTINCT icao24) AS n_aircraft,
       count(*) AS n_reports
FROM timed GROUP BY 1, 2
"""

POSITION_SOURCE_MIX_SQL = f"""
WITH {REPORTS_CTE},
c AS (SELECT CAST(make_timestamp(t_us) AS DATE) AS day, position_source, count(*) AS n FROM timed GROUP BY 1, 2)
SELECT day, position_source, n AS n_reports, n / sum(n) OVER (PARTITION BY day) AS share FROM c
"""

HEAVY_HITTER_AIRCRAFT_SQL = f"""
WITH {REPORTS_CTE},
c AS (SELECT icao24, count(*) AS n FROM reports GROUP BY icao24)
SELECT icao24, n AS est_reports FROM c WHERE n >= 0.01 * (SELECT count(*) FROM reports)
"""

AIRPORT_DIMENSION_LOAD_SQL = """
SELECT * FROM airports
WHERE id IS NOT NULL AND coalesce(length(country_code), 0) <= 2 AND coalesce(length(iata), 0) <= 3
  AND coalesce(length(icao), 0) <= 4 AND coalesce(length(region_name), 0) <= 255 AND coalesce(length(airport), 0) <= 255
"""

ARRIVALS_ROLLUP_SQL = f"""
WITH dedup AS ({FLIGHT_DATA_DEDUPE_SQL}),
located AS (SELECT d.*, a.country_code FROM dedup d LEFT JOIN airports a ON a.id = d.airport_id)
SELECT CAST(CASE WHEN grouping(country_code, airport_id) = 0 THEN 0
                 WHEN grouping(country_code, airport_id) = 1 THEN 1 ELSE 2 END AS INT) AS level,
       country_code, airport_id, count(*) AS n_arrivals, count(DISTINCT icao24) AS n_aircraft
FROM located GROUP BY ROLLUP (country_code, airport_id)
"""

FLIGHT_DATA_AIRPORT_STATS_SQL = f"""
WITH dedup AS ({FLIGHT_DATA_DEDUPE_SQL})
SELECT d.airport_id, (SELECT a.airport FROM airports a WHERE a.id = d.airport_id) AS airport, count(*) AS n_arrivals,
       count(DISTINCT icao24) AS n_aircraft, min(last_contact) AS first_contact, max(last_contact) AS last_contact
FROM dedup d GROUP BY d.airport_id
"""

DEPARTURES_CTE = """
dflag AS (
  SELECT *, min(CASE WHEN on_ground THEN rn_t END) OVER (PARTITION BY icao24, sid) AS gnd_t FROM ranked
),
departure_t AS (
  SELECT * FROM (
    SELECT *, min(CASE WHEN NOT on_ground AND rn_t > gnd_t THEN rn_t END) OVER (PARTITION BY icao24, sid) AS dep_rn
    FROM dflag
  ) WHERE rn_t = dep_rn
)
"""

DEPARTURES_DETECT_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}, {DEPARTURES_CTE}
SELECT icao24, make_timestamp(start_us) AS session_start, event_time, latitude, longitude,
       (SELECT c.airport_id FROM chosen c
         WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', d.latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', d.longitude) AS DECIMAL(38,18)) * 10) AS INT)) AS airport_id
FROM departure_t d
"""

ROUTE_PAIRS_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE}, {CELLS_CTE}, {DEPARTURES_CTE}, {LOOKED_UP_LANDINGS_CTE},
dep AS (
  SELECT d.icao24, d.sid, d.rn_t,
         (SELECT c.airport_id FROM chosen c
           WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', d.latitude) AS DECIMAL(38,18)) * 10) AS INT)
             AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', d.longitude) AS DECIMAL(38,18)) * 10) AS INT)) AS aid
  FROM departure_t d
)
SELECT dep.aid AS from_airport, l.aid AS to_airport, count(*) AS n_flights, count(DISTINCT l.icao24) AS n_aircraft
FROM dep JOIN looked l ON l.icao24 = dep.icao24 AND l.sid = dep.sid
WHERE l.rn_t > dep.rn_t AND dep.aid IS NOT NULL AND l.aid IS NOT NULL
GROUP BY 1, 2
"""

NEAREST_AIRPORT_LOOKUP_SQL = f"""
WITH {REPORTS_CTE}, {LANDINGS_CTE},
cand AS (
  SELECT l.icao24, l.start_us, a.id,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(a.latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - l.longitude) / 2), 2))))) AS d
  FROM landing_t l JOIN airports a ON a.latitude IS NOT NULL AND a.longitude IS NOT NULL
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY icao24, start_us ORDER BY d, id) AS rn FROM cand WHERE d <= 25)
  WHERE rn = 1
)
SELECT l.icao24, make_timestamp(l.start_us) AS session_start, b.id AS airport_id, b.d AS distance_km
FROM landing_t l LEFT JOIN best b ON b.icao24 = l.icao24 AND b.start_us = l.start_us
"""

POSITION_JUMP_OUTLIERS_SQL = f"""
WITH {REPORTS_CTE},
p AS (
  SELECT icao24, t_us, latitude AS la, longitude AS lo,
         lag(t_us) OVER w AS pt, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo
  FROM timed WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
),
s AS (
  SELECT icao24, make_timestamp(pt) AS prev_time, make_timestamp(t_us) AS event_time,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(la - pla) / 2), 2)
           + cos(radians(pla)) * cos(radians(la)) * pow(sin(radians(lo - plo) / 2), 2))))) * 1000 / ((t_us - pt) / 1e6) AS speed_mps
  FROM p WHERE pt IS NOT NULL AND t_us > pt
)
SELECT * FROM s WHERE speed_mps > 600
"""

# Message envelopes and report elements read with DuckDB's JSON functions.
ENVELOPE_CTE = """
env AS (
  SELECT m.*, json_valid(body) AS ok FROM messages m
),
rooted AS (
  SELECT *, CASE WHEN ok THEN json_type(CAST(body AS JSON)) END AS root FROM env
),
keyed AS (
  SELECT *, CASE WHEN root = 'OBJECT' THEN json_keys(body) END AS ks FROM rooted
),
picked AS (
  SELECT *, list_filter(ks, lambda k: lower(k) = 'time')[-1] AS tk,
         list_filter(ks, lambda k: lower(k) = 'states')[-1] AS sk FROM keyed
),
vals AS (
  SELECT *, CASE WHEN tk IS NOT NULL THEN json_extract(body, '$."' || tk || '"') END AS tv,
         CASE WHEN sk IS NOT NULL THEN json_extract(body, '$."' || sk || '"') END AS sv FROM picked
),
parsed AS (
  SELECT msg_seq, routing_key, published_at, ingest_ts,
         (NOT coalesce(ok, false)) OR root IS DISTINCT FROM 'OBJECT'
           OR (sv IS NOT NULL AND json_type(sv) NOT IN ('NULL', 'ARRAY')) AS malformed,
         tv, sv
  FROM vals
),
snap AS (
  SELECT *, CASE WHEN NOT malformed THEN
              CASE WHEN json_type(tv) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(tv, '$') AS BIGINT) ELSE 0 END
            END AS snapshot_time
  FROM parsed
),
elems AS (
  SELECT msg_seq, ingest_ts, routing_key, published_at, snapshot_time, CAST(i AS INT) AS pos,
         json_extract(sv, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(sv) AS BIGINT))) AS i FROM snap
        WHERE NOT malformed AND json_type(sv) = 'ARRAY')
),
checked AS (
  SELECT *,
    CASE
      WHEN json_type(e) <> 'ARRAY' OR json_array_length(e) < 17 THEN 'short_vector'
      WHEN json_type(e, '$[0]') = 'NULL' OR (json_type(e, '$[0]') = 'VARCHAR' AND json_extract_string(e, '$[0]') = 'null')
        THEN 'null_icao24'
      WHEN list_bool_or([json_type(e, '$[' || k || ']') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
                         FOR k IN [3, 4, 5, 6, 7, 9, 10, 11, 13]]) THEN 'bad_number'
      WHEN json_type(e, '$[8]') <> 'BOOLEAN' OR json_type(e, '$[15]') <> 'BOOLEAN' THEN 'bad_boolean'
    END AS reason
  FROM elems
)
"""

SNAPSHOT_ENVELOPE_PARSE_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT msg_seq, malformed, snapshot_time,
       CASE WHEN NOT malformed THEN CAST(coalesce(CASE WHEN json_type(sv) = 'ARRAY' THEN json_array_length(sv) END, 0) AS INT) END
         AS n_states
FROM snap
"""

SNAPSHOT_FLATTEN_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT msg_seq, pos, snapshot_time, CASE WHEN json_type(e) = 'ARRAY' THEN CAST(json_array_length(e) AS INT) END AS n_slots
FROM elems
"""

STATE_VECTOR_VALIDATE_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT msg_seq, CAST(NULL AS INT) AS pos, 'malformed_message' AS reason FROM snap WHERE malformed
UNION ALL
SELECT msg_seq, pos, reason FROM checked WHERE reason IS NOT NULL
"""


def _text_slot(k: int) -> str:
    return f"CASE WHEN json_type(e, '$[{k}]') = 'VARCHAR' THEN json_extract_string(e, '$[{k}]') END"


def _double_slot(k: int) -> str:
    return f"CASE WHEN json_type(e, '$[{k}]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$[{k}]') AS DOUBLE) END"


POSITION_CODE = "CASE WHEN json_type(e, '$[16]') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(e, '$[16]') AS BIGINT) END"

POSITION_LABEL = f"""CASE coalesce({POSITION_CODE}, 0) WHEN 0 THEN 'ADS_B' WHEN 1 THEN 'ASTERIX' WHEN 2 THEN 'MLAT'
                    WHEN 3 THEN 'FLARM' ELSE 'UNKNOWN' END"""

SERIAL_SET = """CASE WHEN json_type(e, '$[12]') = 'ARRAY' AND len(list_filter(list_transform(json_extract(e, '$[12][*]'),
                       lambda x: CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(x, '$') AS INT) END),
                       lambda x: x IS NOT NULL)) > 0
               THEN list_sort(list_distinct(list_filter(list_transform(json_extract(e, '$[12][*]'),
                       lambda x: CASE WHEN json_type(x) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(x, '$') AS INT) END),
                       lambda x: x IS NOT NULL))) END"""

STATE_VECTOR_DECODE_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT msg_seq, pos, snapshot_time, ingest_ts,
       json_extract_string(e, '$[0]') AS icao24, {_text_slot(1)} AS callsign, {_text_slot(2)} AS origin_country,
       {_double_slot(3)} AS last_position_update, {_double_slot(4)} AS last_contact, {_double_slot(5)} AS longitude,
       {_double_slot(6)} AS latitude, {_double_slot(7)} AS baro_altitude,
       json_extract_string(e, '$[8]') = 'true' AS on_ground,
       {_double_slot(9)} AS velocity, {_double_slot(10)} AS heading, {_double_slot(11)} AS vertical_rate,
       {SERIAL_SET} AS serials, {_double_slot(13)} AS geo_altitude, {_text_slot(14)} AS squawk,
       json_extract_string(e, '$[15]') = 'true' AS spi, {POSITION_LABEL} AS position_source
FROM checked WHERE reason IS NULL
"""

POSITION_SOURCE_DECODE_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT msg_seq, pos, {POSITION_CODE} AS raw_code, {POSITION_LABEL} AS position_source
FROM checked WHERE reason IS NULL
"""

CONSUMED_REPORTS_CTE = f"""
{ENVELOPE_CTE.strip()},
consumed AS (
  SELECT c.*, (SELECT published_at FROM messages m WHERE m.msg_seq = c.msg_seq) AS pub
  FROM checked c
  WHERE c.reason IS NULL
    AND (c.routing_key = 'state-vectors' OR starts_with(c.routing_key, 'state-vectors.'))
),
alive_reports AS (
  SELECT *, coalesce(CAST(trunc(CAST(json_extract_string(e, '$[4]') AS DOUBLE) * 1000) AS BIGINT) * 1000
                     * CASE WHEN json_type(e, '$[4]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 1 END,
                     epoch_us(ingest_ts)) AS t_us
  FROM consumed WHERE pub IS NULL OR epoch_us(ingest_ts) - epoch_us(pub) <= 3600000000
)
"""

FUTURE_TIMESTAMP_QUARANTINE_SQL = f"""
WITH {CONSUMED_REPORTS_CTE}
SELECT msg_seq, pos, json_extract_string(e, '$[0]') AS icao24, make_timestamp(t_us) AS event_time, ingest_ts
FROM alive_reports WHERE t_us > epoch_us(ingest_ts) + 60000000
"""

LATE_ROW_DROP_SQL = f"""
WITH {CONSUMED_REPORTS_CTE},
kept AS (SELECT * FROM alive_reports WHERE t_us <= epoch_us(ingest_ts) + 60000000),
kept_messages AS (
  SELECT msg_seq, snapshot_time FROM snap
  WHERE NOT malformed AND (routing_key = 'state-vectors' OR starts_with(routing_key, 'state-vectors.'))
    AND (published_at IS NULL OR epoch_us(ingest_ts) - epoch_us(published_at) <= 3600000000)
),
clock AS (
  SELECT k.msg_seq, greatest(k.snapshot_time * 1000000, (SELECT max(t_us) FROM kept r WHERE r.msg_seq = k.msg_seq)) AS c
  FROM kept_messages k
),
marks AS (
  SELECT msg_seq, max(c) OVER (ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS w
  FROM clock
)
SELECT r.msg_seq, r.pos, json_extract_string(r.e, '$[0]') AS icao24, make_timestamp(r.t_us) AS event_time,
       make_timestamp(m.w) AS watermark
FROM kept r JOIN marks m ON m.msg_seq = r.msg_seq
WHERE r.t_us + 180000000 <= m.w
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
WITH {ENVELOPE_CTE},
per_message AS (
  SELECT s.msg_seq,
         (SELECT count(*) FROM checked c WHERE c.msg_seq = s.msg_seq AND c.reason IS NULL) AS ok,
         (SELECT count(*) FROM checked c WHERE c.msg_seq = s.msg_seq AND c.reason IS NOT NULL) AS bad,
         s.malformed
  FROM snap s
)
SELECT m.routing_key, CAST(m.ingest_ts AS DATE) AS ingest_date, count(*) AS n_messages,
       count(*) FILTER (WHERE NOT (m.routing_key = 'state-vectors' OR starts_with(m.routing_key, 'state-vectors.'))) AS n_topic_dropped,
       count(*) FILTER (WHERE m.published_at IS NOT NULL AND epoch_us(m.ingest_ts) - epoch_us(m.published_at) > 3600000000) AS n_expired,
       count(*) FILTER (WHERE p.malformed) AS n_malformed,
       CAST(sum(p.ok) AS BIGINT) AS n_reports, CAST(sum(p.bad) AS BIGINT) AS n_rejected
FROM messages m JOIN per_message p ON p.msg_seq = m.msg_seq
GROUP BY 1, 2
"""

ARRIVALS_AIRPORT_REMATCH_SQL = """
WITH cells AS (
  SELECT min(id) AS airport_id,
         CAST(trunc(CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) * 10) AS INT) AS lat_cell,
         CAST(trunc(CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) * 10) AS INT) AS lon_cell
  FROM airports_next WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
)
SELECT f.id, f.icao24, f.callsign, f.category, f.origin_country, f.latitude, f.longitude, f.last_contact,
       CAST(CASE WHEN f.latitude = 0 OR f.longitude = 0 THEN -1 ELSE coalesce(c.airport_id, -1) END AS INT) AS airport_id,
       f.created_at
FROM flight_data f
LEFT JOIN cells c
  ON c.lat_cell = CAST(trunc(CAST(printf('%.14e', f.latitude) AS DECIMAL(38,18)) * 10) AS INT)
 AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', f.longitude) AS DECIMAL(38,18)) * 10) AS INT)
"""

LANDING_DEDUPE_ACROSS_RUNS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, row_id DESC) AS nth FROM landing_runs
),
runs AS (SELECT DISTINCT run_ts, covers_from, covers_to FROM landing_runs)
SELECT id, icao24, event_time, callsign, origin_country, latitude, longitude, airport_id, run_ts, row_id
FROM ranked l
WHERE nth = 1 AND NOT EXISTS (
  SELECT 1 FROM runs r
  WHERE r.run_ts > l.run_ts AND r.covers_from <= l.event_time AND l.event_time < r.covers_to
)
"""

FLIGHTS_BUILD_SQL = f"""
WITH {REPORTS_CTE}, {CELLS_CTE},
beside AS (
  SELECT *, t_us - lag(t_us) OVER w <= 3600000000 AS linked, lead(t_us) OVER w - t_us <= 3600000000 AS links,
         lag(on_ground) OVER w AS was_ground, lead(on_ground) OVER w AS then_ground,
         lag(latitude) OVER w AS lat_before, lag(longitude) OVER w AS lon_before,
         lead(latitude) OVER w AS lat_after, lead(longitude) OVER w AS lon_after
  FROM timed
  WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
),
airborne AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce(linked AND NOT was_ground, false))
            OVER (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos) AS flight
  FROM beside WHERE NOT on_ground
),
flights AS (
  SELECT icao24, flight, count(*) AS n_reports, min(t_us) AS first_us, max(t_us) AS last_us,
         first(msg_seq ORDER BY t_us, msg_seq, pos) AS msg_seq, first(pos ORDER BY t_us, msg_seq, pos) AS pos,
         first(callsign ORDER BY t_us, msg_seq, pos) FILTER (WHERE callsign IS NOT NULL) AS callsign,
         max(lat_before) FILTER (WHERE linked AND was_ground) AS from_lat, max(lon_before) FILTER (WHERE linked AND was_ground) AS from_lon,
         max(lat_after) FILTER (WHERE links AND then_ground) AS to_lat, max(lon_after) FILTER (WHERE links AND then_ground) AS to_lon
  FROM airborne GROUP BY icao24, flight
)
SELECT icao24, msg_seq, pos, make_timestamp(first_us) AS first_airborne, make_timestamp(last_us) AS last_airborne, callsign,
       (SELECT c.airport_id FROM chosen c WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', f.from_lat) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', f.from_lon) AS DECIMAL(38,18)) * 10) AS INT)) AS from_airport,
       (SELECT c.airport_id FROM chosen c WHERE c.lat_cell = CAST(trunc(CAST(printf('%.14e', f.to_lat) AS DECIMAL(38,18)) * 10) AS INT)
           AND c.lon_cell = CAST(trunc(CAST(printf('%.14e', f.to_lon) AS DECIMAL(38,18)) * 10) AS INT)) AS to_airport,
       n_reports
FROM flights f
"""

SHARED_ADDRESS_LANDINGS_SQL = f"""
WITH {REPORTS_CTE}, {CELLS_CTE},
named AS (SELECT *, upper(trim(callsign, ' ')) AS c FROM sessioned WHERE length(trim(callsign, ' ')) > 0),
several AS (SELECT icao24, sid FROM named GROUP BY icao24, sid HAVING count(DISTINCT c) >= 2),
gaps AS (
  SELECT n.*, coalesce(t_us - lag(t_us) OVER w > 180000000, true) AS opens
  FROM named n JOIN several s ON s.icao24 = n.icao24 AND s.sid = n.sid
  WINDOW w AS (PARTITION BY n.icao24, n.sid, c ORDER BY t_us, msg_seq, pos)
),
parts AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY icao24, sid, c ORDER BY t_us, msg_seq, pos) AS part FROM gaps),
flown AS (SELECT *, bool_or(NOT on_ground) OVER (PARTITION BY icao24, sid, c, part ORDER BY t_us, msg_seq, pos) AS flew FROM parts),
landed AS (SELECT *, row_number() OVER (PARTITION BY icao24, sid, c, part ORDER BY t_us, msg_seq, pos) AS nth FROM flown WHERE on_ground AND flew)
SELECT icao24, c AS callsign, make_timestamp(start_us) AS session_start, event_time, msg_seq, pos, latitude, longitude,
       (SELECT k.airport_id FROM chosen k WHERE k.lat_cell = CAST(trunc(CAST(printf('%.14e', latitude) AS DECIMAL(38,18)) * 10) AS INT)
           AND k.lon_cell = CAST(trunc(CAST(printf('%.14e', longitude) AS DECIMAL(38,18)) * 10) AS INT)) AS airport_id
FROM landed WHERE nth = 1
"""

LANDINGS_INFERRED_SQL = f"""
WITH {REPORTS_CTE},
beside AS (
  SELECT *, coalesce(t_us - lag(t_us) OVER w <= 3600000000 AND NOT lag(on_ground) OVER w, false) AS goes_on,
         coalesce(lead(t_us) OVER w - t_us > 3600000000, true) AS silent
  FROM timed WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
),
airborne AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos) AS flight FROM beside WHERE NOT on_ground
),
named AS (
  SELECT *, first_value(msg_seq) OVER f AS seq0, first_value(pos) OVER f AS pos0,
         min(CASE WHEN callsign IS NOT NULL THEN {{'t': t_us, 'm': msg_seq, 'p': pos, 'c': callsign}} END)
           OVER (PARTITION BY icao24, flight) AS named
  FROM airborne WINDOW f AS (PARTITION BY icao24, flight ORDER BY t_us, msg_seq, pos)
),
near AS (
  SELECT n.*, a.id,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(a.latitude - n.latitude) / 2), 2)
           + cos(radians(n.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - n.longitude) / 2), 2))))) AS d
  FROM named n JOIN airports a ON a.latitude IS NOT NULL AND a.longitude IS NOT NULL
  WHERE silent AND vertical_rate < 0 AND baro_altitude <= 1000
)
SELECT icao24, seq0 AS msg_seq, pos0 AS pos, named.c AS callsign, make_timestamp(t_us) AS last_airborne, latitude, longitude,
       CAST(id AS INT) AS airport_id, d AS distance_km
FROM near WHERE d <= 25 QUALIFY row_number() OVER (PARTITION BY seq0, pos0 ORDER BY d, id) = 1
"""

AIRPORT_HISTORY_MERGE_SQL = """
WITH versions AS (
  SELECT *, 1 AS list FROM airports UNION ALL SELECT *, 2 AS list FROM airports_next
)
SELECT CAST(id AS BIGINT) AS id, country_code, region_name, iata, icao, airport, latitude, longitude,
       CASE WHEN min(list) = 2 THEN TIMESTAMP '2026-03-03' END AS valid_from,
       CASE WHEN max(list) = 1 THEN TIMESTAMP '2026-03-03' END AS valid_to
FROM versions GROUP BY id, country_code, region_name, iata, icao, airport, latitude, longitude
"""

FLIGHT_TRACKS_SQL = f"""
WITH {REPORTS_CTE},
beside AS (
  SELECT *, coalesce(t_us - lag(t_us) OVER w <= 3600000000 AND NOT lag(on_ground) OVER w, false) AS goes_on
  FROM timed WINDOW w AS (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos)
),
airborne AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY icao24 ORDER BY t_us, msg_seq, pos) AS flight
  FROM beside WHERE NOT on_ground
),
named AS (
  SELECT icao24, flight, t_us, latitude, longitude, baro_altitude, msg_seq AS by_seq, pos AS by_pos,
         first(msg_seq) OVER w AS msg_seq, first(pos) OVER w AS pos
  FROM airborne WINDOW w AS (PARTITION BY icao24, flight ORDER BY t_us, airborne.msg_seq, airborne.pos)
),
fixes AS (
  SELECT * FROM named WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY msg_seq, pos, t_us ORDER BY by_seq, by_pos) = 1
),
spans AS (
  SELECT icao24, msg_seq, pos,
         unnest(generate_series(CAST(ceil(min(t_us) / 60000000) AS BIGINT), CAST(floor(max(t_us) / 60000000) AS BIGINT))) * 60000000 AS m
  FROM fixes GROUP BY icao24, msg_seq, pos
),
around AS (
  SELECT s.*, b.t_us AS t1, b.latitude AS lat1, b.longitude AS lon1, b.baro_altitude AS alt1,
         a.t_us AS t2, a.latitude AS lat2, a.longitude AS lon2, a.baro_altitude AS alt2
  FROM spans s
  ASOF JOIN fixes b ON s.msg_seq = b.msg_seq AND s.pos = b.pos AND s.m >= b.t_us
  ASOF JOIN fixes a ON s.msg_seq = a.msg_seq AND s.pos = a.pos AND s.m <= a.t_us
),
shares AS (
  SELECT *, CASE WHEN t1 = t2 THEN 0 ELSE (m - t1) / (t2 - t1) END AS share,
         CASE WHEN lon2 - lon1 > 180 THEN lon2 - lon1 - 360 WHEN lon2 - lon1 <= -180 THEN lon2 - lon1 + 360 ELSE lon2 - lon1 END AS east
  FROM around
)
SELECT icao24, msg_seq, pos, make_timestamp(m) AS minute, lat1 + share * (lat2 - lat1) AS latitude,
       CASE WHEN lon1 + share * east >= 180 THEN lon1 + share * east - 360
            WHEN lon1 + share * east < -180 THEN lon1 + share * east + 360 ELSE lon1 + share * east END AS longitude,
       alt1 + share * (alt2 - alt1) AS baro_altitude, (t2 - t1) / 1000000 AS gap_s
FROM shares
"""

CLOSE_ENCOUNTERS_SQL = f"""
WITH {ENVELOPE_CTE.replace("FROM messages", "FROM region_snapshots")},
flying AS (
  SELECT DISTINCT snapshot_time AS taken, json_extract_string(e, '$[0]') AS icao24,
         {_double_slot(6)} AS lat, {_double_slot(5)} AS lon, {_double_slot(7)} AS alt
  FROM checked
  WHERE reason IS NULL AND json_extract_string(e, '$[8]') = 'false' AND snapshot_time <> 0
    AND (routing_key = 'state-vectors' OR starts_with(routing_key, 'state-vectors.'))
    AND (published_at IS NULL OR epoch_us(ingest_ts) - epoch_us(published_at) <= 3600000000)
),
pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.taken,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM flying a JOIN flying b ON a.taken = b.taken AND a.icao24 < b.icao24
  WHERE abs(a.alt - b.alt) < 304.8 AND a.lat BETWEEN -90 AND 90 AND b.lat BETWEEN -90 AND 90
    AND a.lon BETWEEN -180 AND 180 AND b.lon BETWEEN -180 AND 180
),
moments AS (SELECT icao24_a, icao24_b, taken, min(km) AS km FROM pairs WHERE km < 9.26 GROUP BY ALL),
opened AS (
  SELECT *, coalesce(taken - lag(taken) OVER (PARTITION BY icao24_a, icao24_b ORDER BY taken) > 180, true) AS opens FROM moments
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY icao24_a, icao24_b ORDER BY taken) AS nth FROM opened)
SELECT icao24_a, icao24_b, min(taken) AS first_time, max(taken) AS last_time, count(*) AS n_snapshots, min(km) AS min_distance_km
FROM numbered GROUP BY icao24_a, icao24_b, nth
"""
