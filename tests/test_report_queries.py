"""The report jobs against independently written DuckDB SQL, on normal and odd-row tables."""

from __future__ import annotations

import pytest

from parcelwatch.plans import complaints, enforcement, licenses, reference_sql, report
from tests.compare import assert_same

CASES = [
    ("license_extract", licenses.license_extract_query, reference_sql.LICENSE_EXTRACT_SQL),
    ("license_matrix", licenses.license_matrix_query, reference_sql.LICENSE_MATRIX_SQL),
    ("license_status", licenses.license_status_query, reference_sql.LICENSE_STATUS_SQL),
    ("business_names", licenses.business_names_query, reference_sql.BUSINESS_NAMES_SQL),
    ("license_profile", licenses.license_profile_query, reference_sql.LICENSE_PROFILE_SQL),
    ("service_request_extract", complaints.service_request_extract_query, reference_sql.SERVICE_REQUEST_EXTRACT_SQL),
    ("complaint_extract", complaints.complaint_extract_query, reference_sql.COMPLAINT_EXTRACT_SQL),
    ("cohort_accounts", complaints.cohort_accounts_query, reference_sql.COHORT_ACCOUNTS_SQL),
    ("cohort_complaints", complaints.cohort_complaints_query, reference_sql.COHORT_COMPLAINTS_SQL),
    ("unlicensed_properties", complaints.unlicensed_properties_query, reference_sql.UNLICENSED_PROPERTIES_SQL),
    ("complaint_311_link", complaints.complaint_311_link_query, reference_sql.COMPLAINT_311_LINK_SQL),
    ("complaint_311_share", complaints.complaint_311_share_query, reference_sql.COMPLAINT_311_SHARE_SQL),
    ("investigation_timeliness", complaints.investigation_timeliness_query, reference_sql.INVESTIGATION_TIMELINESS_SQL),
    ("resolution_timeliness", complaints.resolution_timeliness_query, reference_sql.RESOLUTION_TIMELINESS_SQL),
    ("complaint_summary", complaints.complaint_summary_query, reference_sql.COMPLAINT_SUMMARY_SQL),
    ("slowest_investigation_ranking", complaints.slowest_investigation_ranking_query,
     reference_sql.SLOWEST_INVESTIGATION_RANKING_SQL),
    ("slowest_resolution_ranking", complaints.slowest_resolution_ranking_query,
     reference_sql.SLOWEST_RESOLUTION_RANKING_SQL),
    ("investigation_summary", enforcement.investigation_summary_query, reference_sql.INVESTIGATION_SUMMARY_SQL),
    ("violation_summary", enforcement.violation_summary_query, reference_sql.VIOLATION_SUMMARY_SQL),
    ("property_universe", report.property_universe_query, reference_sql.PROPERTY_UNIVERSE_SQL),
    ("property_report", report.property_report_query, reference_sql.PROPERTY_REPORT_SQL),
    ("property_report_by_account", report.property_report_by_account_query,
     reference_sql.PROPERTY_REPORT_BY_ACCOUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, job, sql):
    assert assert_same(job(spark, sf001), duck_sf001, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
