"""Citywide, violation, landing, delivery and tract jobs against independently written DuckDB SQL."""

from __future__ import annotations

import pytest

from parcelwatch.plans import areas, complaints, enforcement, landing, licenses, publish
from parcelwatch.plans import reference_sql as sql
from tests.compare import assert_same

CASES = [
    ("license_status_by_type", licenses.license_status_by_type_query, sql.LICENSE_STATUS_BY_TYPE_SQL),
    ("active_license_past_expiry", licenses.active_license_past_expiry_query, sql.ACTIVE_LICENSE_PAST_EXPIRY_SQL),
    ("owner_portfolio", licenses.owner_portfolio_query, sql.OWNER_PORTFOLIO_SQL),
    ("license_issuance_trend", licenses.license_issuance_trend_query, sql.LICENSE_ISSUANCE_TREND_SQL),
    ("monthly_complaint_trend", complaints.monthly_complaint_trend_query, sql.MONTHLY_COMPLAINT_TREND_SQL),
    ("complaint_code_mix", complaints.complaint_code_mix_query, sql.COMPLAINT_CODE_MIX_SQL),
    ("uninvestigated_complaints", complaints.uninvestigated_complaints_query, sql.UNINVESTIGATED_COMPLAINTS_SQL),
    ("investigation_delay_histogram", complaints.investigation_delay_histogram_query,
     sql.INVESTIGATION_DELAY_HISTOGRAM_SQL),
    ("complaint_resolution_by_code", complaints.complaint_resolution_by_code_query,
     sql.COMPLAINT_RESOLUTION_BY_CODE_SQL),
    ("approx_top_complaint_codes", complaints.approx_top_complaint_codes_query, sql.APPROX_TOP_COMPLAINT_CODES_SQL),
    ("violations_current", landing.violations_current_query, sql.VIOLATIONS_CURRENT_SQL),
    ("violation_priority_by_year", enforcement.violation_priority_by_year_query, sql.VIOLATION_PRIORITY_BY_YEAR_SQL),
    ("open_violation_backlog", enforcement.open_violation_backlog_query, sql.OPEN_VIOLATION_BACKLOG_SQL),
    ("repeat_violation_accounts", enforcement.repeat_violation_accounts_query, sql.REPEAT_VIOLATION_ACCOUNTS_SQL),
    ("violation_cohort_share", enforcement.violation_cohort_share_query, sql.VIOLATION_COHORT_SHARE_SQL),
    ("account_enforcement_history", enforcement.account_enforcement_history_query,
     sql.ACCOUNT_ENFORCEMENT_HISTORY_SQL),
    ("service_requests_current", landing.service_requests_current_query, sql.SERVICE_REQUESTS_CURRENT_SQL),
    ("duplicate_request_audit", landing.duplicate_request_audit_query, sql.DUPLICATE_REQUEST_AUDIT_SQL),
    ("data_quality_counts", landing.data_quality_counts_query, sql.DATA_QUALITY_COUNTS_SQL),
    ("complaints_landing", landing.complaints_landing_query, sql.COMPLAINTS_LANDING_SQL),
    ("report_snapshot_refresh", publish.report_snapshot_refresh_query, sql.REPORT_SNAPSHOT_REFRESH_SQL),
    ("property_report_geojson", publish.property_report_geojson_query, sql.PROPERTY_REPORT_GEOJSON_SQL),
    ("weekly_refresh", publish.weekly_refresh_query, sql.PROPERTY_REPORT_SQL),
    ("assign_tract", areas.assign_tract_query, sql.ASSIGN_TRACT_SQL),
    ("tract_rollup", areas.tract_rollup_query, sql.TRACT_ROLLUP_SQL),
    ("tract_demographics", areas.tract_demographics_query, sql.TRACT_DEMOGRAPHICS_SQL),
    ("area_response_times", areas.area_response_times_query, sql.AREA_RESPONSE_TIMES_SQL),
    ("correlation_matrix", areas.correlation_matrix_query, sql.CORRELATION_MATRIX_SQL),
    ("property_map_layer", areas.property_map_layer_query, sql.PROPERTY_MAP_LAYER_SQL),
    ("tract_map_layer", areas.tract_map_layer_query, sql.TRACT_MAP_LAYER_SQL),
    ("tract_license_density", areas.tract_license_density_query, sql.TRACT_LICENSE_DENSITY_SQL),
    ("service_requests_by_tract", areas.service_requests_by_tract_query, sql.SERVICE_REQUESTS_BY_TRACT_SQL),
    ("complaints_per_capita_by_tract", areas.complaints_per_capita_by_tract_query,
     sql.COMPLAINTS_PER_CAPITA_BY_TRACT_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, job, query):
    assert assert_same(job(spark, sf001), duck_sf001, query) > 0


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, job, query):
    assert_same(job(spark, odd), duck_odd, query)
