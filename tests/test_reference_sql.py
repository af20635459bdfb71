"""Every query with reference SQL agrees with DuckDB over the same tables."""

import os

import pytest

from conftest import data_root
from farelens.plans import fare_queries as FQ
from farelens.plans import flight_queries as HQ
from farelens.plans import ingest_queries as IQ
from farelens.plans import profile_queries as PQ
from farelens.plans import stream_queries as SQ
from oracle import assert_same_rows

CASES = [
    (IQ.ingest_offer_lines, IQ.INGEST_OFFER_LINES_SQL),
    (IQ.rejected_offer_lines, IQ.REJECTED_OFFER_LINES_SQL),
    (IQ.valid_line_count, IQ.VALID_LINE_COUNT_SQL),
    (IQ.valid_line_count_by_file, IQ.VALID_LINE_COUNT_BY_FILE_SQL),
    (FQ.route_facts, FQ.ROUTE_FACTS_SQL),
    (FQ.route_avg_distance, FQ.ROUTE_AVG_DISTANCE_SQL),
    (FQ.distance_bounds, FQ.DISTANCE_BOUNDS_SQL),
    (FQ.route_distance_classes, FQ.ROUTE_DISTANCE_CLASSES_SQL),
    (FQ.route_distance_classes_threshold, FQ.ROUTE_DISTANCE_CLASSES_THRESHOLD_SQL),
    (FQ.preview_classified_routes, FQ.PREVIEW_CLASSIFIED_ROUTES_SQL),
    (FQ.classified_offers, FQ.CLASSIFIED_OFFERS_SQL),
    (FQ.monthly_fare_totals, FQ.MONTHLY_FARE_TOTALS_SQL),
    (FQ.seasonal_fares, FQ.SEASONAL_FARES_SQL),
    (FQ.seasonal_fares_single_scan, FQ.SEASONAL_FARES_SQL),
    (FQ.seasonal_fares_threshold, FQ.SEASONAL_FARES_THRESHOLD_SQL),
    (FQ.seasonal_fares_itineraries, FQ.SEASONAL_FARES_ITINERARIES_SQL),
    (FQ.fare_matrix, FQ.FARE_MATRIX_SQL),
    (FQ.fare_seasonality, FQ.FARE_SEASONALITY_SQL),
    (FQ.route_monthly_fares, FQ.ROUTE_MONTHLY_FARES_SQL),
    (FQ.lead_time_fares, FQ.LEAD_TIME_FARES_SQL),
    (HQ.airline_fare_summary, HQ.AIRLINE_FARE_SUMMARY_SQL),
    (HQ.flight_fare_history, HQ.FLIGHT_FARE_HISTORY_SQL),
    (HQ.split_ticket_fares, HQ.SPLIT_TICKET_FARES_SQL),
    (HQ.itinerary_audit, HQ.ITINERARY_AUDIT_SQL),
    (PQ.prepare_itineraries, PQ.WIDE_SQL),
    (PQ.table_shape, PQ.TABLE_SHAPE_SQL),
    (PQ.column_info, PQ.COLUMN_INFO_SQL),
    (PQ.wide_column_info, PQ.WIDE_COLUMN_INFO_SQL),
    (PQ.duplicate_count, PQ.DUPLICATE_COUNT_SQL),
    (PQ.null_counts, PQ.NULL_COUNTS_SQL),
    (PQ.describe_columns, PQ.DESCRIBE_COLUMNS_SQL),
    (PQ.histograms, PQ.HISTOGRAMS_SQL),
    (PQ.boolean_counts, PQ.BOOLEAN_COUNTS_SQL),
    (PQ.airport_counts, PQ.AIRPORT_COUNTS_SQL),
    (PQ.airport_ranks, PQ.AIRPORT_RANKS_SQL),
    (PQ.value_shares, PQ.VALUE_SHARES_SQL),
    (PQ.monthly_volume, PQ.MONTHLY_VOLUME_SQL),
    (PQ.lead_time_box, PQ.LEAD_TIME_BOX_SQL),
    (PQ.correlation_matrix, PQ.CORRELATION_MATRIX_SQL),
    (PQ.category_dictionary, PQ.CATEGORY_DICTIONARY_SQL),
    (PQ.preview_offers, PQ.PREVIEW_OFFERS_SQL),
    (PQ.travel_duration_seconds, PQ.TRAVEL_DURATION_SECONDS_SQL),
    (PQ.segment_route_labels, PQ.SEGMENT_ROUTE_LABELS_SQL),
    (PQ.segment_route_counts, PQ.SEGMENT_ROUTE_COUNTS_SQL),
    (PQ.top_segment_routes, PQ.TOP_SEGMENT_ROUTES_SQL),
    (PQ.segment_distance_duration, PQ.SEGMENT_DISTANCE_DURATION_SQL),
    (PQ.itinerary_legs, PQ.ITINERARY_LEGS_SQL),
    (PQ.search_flight_months, PQ.SEARCH_FLIGHT_MONTHS_SQL),
    (SQ.incremental_offer_ingest, IQ.INGEST_OFFER_LINES_SQL),
    (SQ.streaming_monthly_volume, SQ.STREAMING_MONTHLY_VOLUME_SQL),
    (SQ.streaming_seasonal_fares, FQ.SEASONAL_FARES_SQL),
    (SQ.daily_landed_counts, SQ.DAILY_LANDED_COUNTS_SQL),
    (SQ.fare_drop_alerts, SQ.FARE_DROP_ALERTS_SQL),
    (SQ.current_route_fares, SQ.CURRENT_ROUTE_FARES_SQL),
    (SQ.search_sessions, SQ.SEARCH_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sf_small, sql, rel=1e-9)


ODD_CASES = [c for c in CASES if c[0] in (
    IQ.ingest_offer_lines, IQ.valid_line_count_by_file, FQ.seasonal_fares, FQ.seasonal_fares_single_scan,
    FQ.seasonal_fares_itineraries, FQ.lead_time_fares, HQ.airline_fare_summary, HQ.flight_fare_history,
    HQ.split_ticket_fares, HQ.itinerary_audit, SQ.fare_drop_alerts, SQ.current_route_fares, SQ.search_sessions,
    PQ.duplicate_count, PQ.null_counts, PQ.describe_columns, PQ.histograms,
    PQ.search_flight_months, PQ.correlation_matrix, PQ.value_shares, PQ.category_dictionary, PQ.segment_route_counts,
)]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, query, sql):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(query(spark, odd), odd, sql, rel=1e-9)
