import pytest

from tests.frames import assert_same_rows
from touchdown.plans import  sql, tables, traffic


ANALYSES = [
    (traffic.session_summary, sql.SESSION_SUMMARY_SQL),
    (traffic.aircraft_activity, sql.AIRCRAFT_ACTIVITY_SQL),
    (traffic.arrivals_per_airport_day, sql.ARRIVALS_PER_AIRPORT_DAY_SQL),
    (traffic.busiest_airports_top10, sql.BUSIEST_AIRPORTS_TOP10_SQL),
    (traffic.landings_without_airport, sql.LANDINGS_WITHOUT_AIRPORT_SQL),
    (traffic.airport_cell_conflicts, sql.AIRPORT_CELL_CONFLICTS_SQL),
    (traffic.coverage_gaps, sql.COVERAGE_GAPS_SQL),
    (traffic.touch_and_go_count, sql.TOUCH_AND_GO_COUNT_SQL),
    (traffic.taxi_in_time, sql.TAXI_IN_TIME_SQL),
    (traffic.flight_distance, sql.FLIGHT_DISTANCE_SQL),
    (traffic.altitude_profile_landing, sql.ALTITUDE_PROFILE_LANDING_SQL),
    (traffic.report_dedupe, sql.REPORT_DEDUPE_SQL),
    (traffic.duplicate_report_stats, sql.DUPLICATE_REPORT_STATS_SQL),
    (traffic.callsign_consistency, sql.CALLSIGN_CONSISTENCY_SQL),
    (traffic.callsign_top20, sql.CALLSIGN_TOP20_SQL),
    (traffic.squawk_emergency_events, sql.SQUAWK_EMERGENCY_EVENTS_SQL),
    (traffic.active_aircraft_per_hour, sql.ACTIVE_AIRCRAFT_PER_HOUR_SQL),
    (traffic.traffic_density_grid, sql.TRAFFIC_DENSITY_GRID_SQL),
    (traffic.origin_country_traffic, sql.ORIGIN_COUNTRY_TRAFFIC_SQL),
    (traffic.position_source_mix, sql.POSITION_SOURCE_MIX_SQL),
    (traffic.heavy_hitter_aircraft, sql.HEAVY_HITTER_AIRCRAFT_SQL),
    (tables.airport_dimension_load, sql.AIRPORT_DIMENSION_LOAD_SQL),
    (tables.arrivals_rollup, sql.ARRIVALS_ROLLUP_SQL),
    (tables.flight_data_airport_stats, sql.FLIGHT_DATA_AIRPORT_STATS_SQL),
    (traffic.departures_detect, sql.DEPARTURES_DETECT_SQL),
    (traffic.route_pairs, sql.ROUTE_PAIRS_SQL),
    (traffic.nearest_airport_lookup, sql.NEAREST_AIRPORT_LOOKUP_SQL),
    (traffic.position_jump_outliers, sql.POSITION_JUMP_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,reference", ANALYSES, ids=[q.__name__ for q, _ in ANALYSES])
def test_analysis_matches_reference_sql(spark, data_root, query, reference):
    tables_dir = f"{data_root}/odd"
    assert_same_rows(query(spark, tables_dir), reference, tables_dir) >= 0
