"""Reference SQL for the report jobs, written independently of the DataFrame code.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names, with the default parameters written in: run
date 2025-01-01 (look-back from 2021-01-02), violations from 2018-01-01. The
tests run each one beside its Spark job and compare the rows.
"""

from __future__ import annotations

from parcelwatch.config import EXCLUDED_CODES, INDICATOR_CODES, LICENSE_TYPES, SERVICE_NAMES


def _list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_LOOKBACK = "TIMESTAMP '2021-01-02 00:00:00'"
_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
_SINCE = "TIMESTAMP '2018-01-01 00:00:00'"
_DAY_US = "86400000000"

# Short names for the three relevant license types.
_M, _H, _J = LICENSE_TYPES

LICENSE_EXTRACT_CTE = f"""
le AS (
  SELECT cartodb_id, opa_account_num, opa_owner, business_name, address, licensetype, licensestatus,
         parcel_id_num, mostrecentissuedate, geometry
  FROM business_licenses
  WHERE licensetype IN ({_list(LICENSE_TYPES)})
    AND mostrecentissuedate >= {_LOOKBACK}
    AND (parcel_id_num IS NULL OR parcel_id_num <> 'RETIRED')
)"""

COMPLAINT_EXTRACT_CTE = f"""
ce_raw AS (
  SELECT DISTINCT ON (cartodb_id)
         cartodb_id, opa_account_num, opa_owner, address, complaintcodename, ticket_num_311,
         try_strptime(complaintdate, '%Y-%m-%dT%H:%M:%S') AS complaintdate,
         try_strptime(initialinvestigation_date, '%Y-%m-%dT%H:%M:%S') AS initialinvestigation_date,
         try_strptime(complaintresolution_date, '%Y-%m-%dT%H:%M:%S') AS complaintresolution_date,
         geometry
  FROM complaints
  WHERE complaintcodename IS NOT NULL AND complaintcodename NOT IN ({_list(EXCLUDED_CODES)})
),
ce AS (SELECT * FROM ce_raw WHERE complaintdate >= {_LOOKBACK})"""

REQUEST_EXTRACT_CTE = f"""
sr AS (
  SELECT cartodb_id, service_request_id, CAST(service_request_id AS VARCHAR) AS request_id_text,
         service_name, requested_datetime
  FROM public_cases_fc
  WHERE service_name IN ({_list(SERVICE_NAMES)}) AND requested_datetime >= {_LOOKBACK}
)"""

COHORT_CTE = f"""
licensed AS (SELECT DISTINCT opa_account_num FROM le WHERE opa_account_num IS NOT NULL),
flagged AS (
  SELECT DISTINCT opa_account_num FROM ce
  WHERE opa_account_num IS NOT NULL AND complaintcodename IN ({_list(INDICATOR_CODES)})
    AND opa_account_num NOT IN (SELECT opa_account_num FROM licensed)
),
cohort AS (
  SELECT opa_account_num, 'licensed' AS kind FROM licensed
  UNION ALL SELECT opa_account_num, 'flagged' AS kind FROM flagged
),
cc AS (SELECT * FROM ce WHERE opa_account_num IN (SELECT opa_account_num FROM cohort))"""

BASE = f"WITH {LICENSE_EXTRACT_CTE},{COMPLAINT_EXTRACT_CTE},{REQUEST_EXTRACT_CTE},{COHORT_CTE}"


def _ts_counts(prefix: str = "") -> str:
    statuses = ("Active", "Closed", "Expired", "Inactive", "Revoked")
    out = []
    for t in LICENSE_TYPES:
        label = t.replace(" / ", "_").replace(" ", "_")
        for s in statuses:
            out.append(f"CAST(count(*) FILTER (WHERE {prefix}licensetype = '{t}' AND {prefix}licensestatus = '{s}') "
                       f"AS BIGINT) AS {label}_{s}")
    return ",\n  ".join(out)


LICENSE_EXTRACT_SQL = f"WITH {LICENSE_EXTRACT_CTE} SELECT * FROM le"

LICENSE_MATRIX_SQL = f"""WITH {LICENSE_EXTRACT_CTE}
SELECT opa_account_num, opa_owner,
  {_ts_counts()}
FROM le
WHERE opa_account_num IS NOT NULL AND opa_owner IS NOT NULL AND licensestatus IS NOT NULL
GROUP BY opa_account_num, opa_owner"""

_STATUS_COUNTS = ",\n  ".join(
    f"CAST(count(*) FILTER (WHERE licensestatus = '{s}') AS BIGINT) AS {s}"
    for s in ("Active", "Closed", "Expired", "Inactive", "Revoked"))

LICENSE_STATUS_CTE = f"""
ls AS (
  SELECT opa_account_num,
  {_STATUS_COUNTS}
  FROM le WHERE opa_account_num IS NOT NULL AND licensestatus IS NOT NULL
  GROUP BY opa_account_num
),
ls2 AS (SELECT *, CASE WHEN Active > 0 THEN 'Active' ELSE 'Not Active' END AS Active_TF FROM ls)"""

LICENSE_STATUS_SQL = f"WITH {LICENSE_EXTRACT_CTE},{LICENSE_STATUS_CTE} SELECT * FROM ls2"

BUSINESS_NAMES_CTE = """
bn AS (
  SELECT opa_account_num, string_agg(coalesce(business_name, 'NA'), ', ' ORDER BY cartodb_id) AS business_name
  FROM le WHERE opa_account_num IS NOT NULL GROUP BY opa_account_num
)"""

BUSINESS_NAMES_SQL = f"WITH {LICENSE_EXTRACT_CTE},{BUSINESS_NAMES_CTE} SELECT * FROM bn"

_TS_NAMES = [f"{t.replace(' / ', '_').replace(' ', '_')}_{s}" for t in LICENSE_TYPES
             for s in ("Active", "Closed", "Expired", "Inactive", "Revoked")]

LICENSE_PROFILE_CTE = f"""
lm AS (
  SELECT opa_account_num, opa_owner,
  {_ts_counts()}
  FROM le WHERE opa_account_num IS NOT NULL AND opa_owner IS NOT NULL AND licensestatus IS NOT NULL
  GROUP BY opa_account_num, opa_owner
),
vec AS (SELECT DISTINCT opa_account_num, {", ".join(_TS_NAMES)} FROM lm),
places AS (SELECT DISTINCT opa_account_num, opa_owner, address, geometry FROM le WHERE opa_account_num IS NOT NULL),
lp AS (
  SELECT DISTINCT ls2.opa_account_num, Active, Closed, Expired, Inactive, Revoked, Active_TF,
         {", ".join(f"coalesce(vec.{c}, 0) AS {c}" for c in _TS_NAMES)},
         bn.business_name, places.opa_owner, places.address, places.geometry
  FROM ls2
  LEFT JOIN vec ON vec.opa_account_num = ls2.opa_account_num
  LEFT JOIN bn ON bn.opa_account_num = ls2.opa_account_num
  LEFT JOIN places ON places.opa_account_num = ls2.opa_account_num
)"""

LICENSE_PROFILE_SQL = (f"WITH {LICENSE_EXTRACT_CTE},{LICENSE_STATUS_CTE},{BUSINESS_NAMES_CTE},{LICENSE_PROFILE_CTE} "
                       "SELECT * FROM lp")

SERVICE_REQUEST_EXTRACT_SQL = f"WITH {REQUEST_EXTRACT_CTE} SELECT * FROM sr"

COMPLAINT_EXTRACT_SQL = f"WITH {COMPLAINT_EXTRACT_CTE} SELECT * FROM ce"

COHORT_ACCOUNTS_SQL = f"{BASE} SELECT * FROM cohort"

COHORT_COMPLAINTS_SQL = f"{BASE} SELECT * FROM cc"

UNLICENSED_PROPERTIES_SQL = f"""{BASE}
SELECT DISTINCT opa_account_num, opa_owner, address, geometry FROM ce
WHERE opa_account_num IN (SELECT opa_account_num FROM flagged)"""

LINK_CTE = """
link AS (
  SELECT cc.cartodb_id AS complaint_id, cc.opa_account_num, cc.ticket_num_311, sr.cartodb_id AS request_row_id,
         CASE WHEN sr.cartodb_id IS NULL THEN 'F' ELSE 'T' END AS called
  FROM cc LEFT JOIN sr ON cc.ticket_num_311 = sr.request_id_text
)"""

COMPLAINT_311_LINK_SQL = f"{BASE},{LINK_CTE} SELECT * FROM link"

SHARE_CTE = """
share AS (
  SELECT opa_account_num, CAST(count(*) AS BIGINT) AS number_complaints,
         100.0 * count(*) FILTER (WHERE called = 'T') / count(*) AS perc_311
  FROM link GROUP BY opa_account_num
)"""

COMPLAINT_311_SHARE_SQL = f"{BASE},{LINK_CTE},{SHARE_CTE} SELECT * FROM share"

TIMELINESS_CTE = f"""
inv AS (
  SELECT opa_account_num,
         CAST(count(*) FILTER (WHERE initialinvestigation_date IS NULL) AS BIGINT) AS no_investigation,
         CAST(count(*) FILTER (WHERE initialinvestigation_date >= complaintdate) AS BIGINT)
           AS number_complaints_investigated,
         avg(epoch_us(initialinvestigation_date) - epoch_us(complaintdate))
           FILTER (WHERE initialinvestigation_date >= complaintdate) / {_DAY_US} AS mean_days_to_investigation
  FROM cc GROUP BY opa_account_num
),
res AS (
  SELECT opa_account_num,
         CAST(count(complaintresolution_date) AS BIGINT) AS number_complaints_resolved,
         CAST(count(*) FILTER (WHERE complaintresolution_date IS NULL) AS BIGINT) AS no_resolution,
         avg(epoch_us(complaintresolution_date) - epoch_us(complaintdate)) / {_DAY_US} AS mean_days_to_resolution
  FROM cc GROUP BY opa_account_num
)"""

INVESTIGATION_TIMELINESS_SQL = f"{BASE},{TIMELINESS_CTE} SELECT * FROM inv"

RESOLUTION_TIMELINESS_SQL = f"{BASE},{TIMELINESS_CTE} SELECT * FROM res"

SUMMARY_CTE = """
cs AS (
  SELECT share.opa_account_num, number_complaints, perc_311,
         coalesce(no_investigation, 0) AS no_investigation,
         coalesce(number_complaints_investigated, 0) AS number_complaints_investigated,
         CAST(floor(mean_days_to_investigation) AS BIGINT) AS mean_time_to_investigation,
         coalesce(number_complaints_resolved, 0) AS number_complaints_resolved,
         coalesce(no_resolution, 0) AS no_resolution,
         CAST(floor(mean_days_to_resolution) AS BIGINT) AS time_to_resolution
  FROM share
  LEFT JOIN inv ON inv.opa_account_num = share.opa_account_num
  LEFT JOIN res ON res.opa_account_num = share.opa_account_num
)"""

COMPLAINT_SUMMARY_SQL = f"{BASE},{LINK_CTE},{SHARE_CTE},{TIMELINESS_CTE},{SUMMARY_CTE} SELECT * FROM cs"

SLOWEST_INVESTIGATION_RANKING_SQL = f"""{BASE},{TIMELINESS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_days_to_investigation DESC, opa_account_num ASC) AS BIGINT) AS rank,
       opa_account_num, mean_days_to_investigation
FROM inv WHERE mean_days_to_investigation IS NOT NULL"""

SLOWEST_RESOLUTION_RANKING_SQL = f"""{BASE},{TIMELINESS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_days_to_resolution DESC, opa_account_num ASC) AS BIGINT) AS rank,
       opa_account_num, mean_days_to_resolution
FROM res WHERE mean_days_to_resolution IS NOT NULL"""

INVESTIGATION_SUMMARY_CTE = f"""
isum AS (
  SELECT opa_account_num, CAST(count(*) AS BIGINT) AS overall_num_investigations
  FROM case_investigations
  WHERE investigationcompleted >= {_LOOKBACK} AND opa_account_num IN (SELECT opa_account_num FROM cohort)
  GROUP BY opa_account_num
)"""

INVESTIGATION_SUMMARY_SQL = f"{BASE},{INVESTIGATION_SUMMARY_CTE} SELECT * FROM isum"

_PRIORITIES = ("HAZARDOUS", "IMMINENTLY DANGEROUS", "NON HAZARDOUS", "STANDARD", "UNSAFE")

VIOLATION_SUMMARY_CTE = f"""
vsum AS (
  SELECT opa_account_num,
  {", ".join(f"CAST(count(*) FILTER (WHERE caseprioritydesc = '{p}') AS BIGINT) AS {p.replace(' ', '_')}"
             for p in _PRIORITIES)},
  CAST(count(*) AS BIGINT) AS total_violations
  FROM violations
  WHERE casecreateddate >= {_SINCE} AND opa_account_num IN (SELECT opa_account_num FROM cohort)
  GROUP BY opa_account_num
  HAVING count(caseprioritydesc) > 0
)"""

VIOLATION_SUMMARY_SQL = f"{BASE},{VIOLATION_SUMMARY_CTE} SELECT * FROM vsum"

_REPORT_TS_ORDER = ("M_Inactive", "M_Active", "H_Expired", "M_Expired", "H_Active", "H_Inactive", "J_Inactive",
                    "H_Closed", "J_Active", "J_Revoked", "M_Closed", "J_Expired", "M_Revoked", "J_Closed",
                    "H_Revoked")
_LONG = {"M": _M, "H": _H, "J": _J}
REPORT_TS_NAMES = [f"{_LONG[k[0]].replace(' / ', '_').replace(' ', '_')}_{k[2:]}" for k in _REPORT_TS_ORDER]

UNIVERSE_CTE = f"""
stacked AS (
  SELECT opa_account_num, opa_owner, business_name, address, geometry, Active, Closed, Expired, Inactive, Revoked,
         Active_TF, {", ".join(REPORT_TS_NAMES)}
  FROM lp
  UNION ALL
  SELECT opa_account_num, opa_owner, NULL, address, geometry, 0, 0, 0, 0, 0, NULL,
         {", ".join("0" for _ in REPORT_TS_NAMES)}
  FROM (SELECT DISTINCT opa_account_num, opa_owner, address, geometry FROM ce
        WHERE opa_account_num IN (SELECT opa_account_num FROM flagged))
),
pu AS (
  SELECT opa_account_num, coalesce(opa_owner, '0') AS opa_owner, coalesce(business_name, '0') AS business_name,
         coalesce(address, '0') AS address, geometry, Active, Closed, Expired, Inactive, Revoked,
         coalesce(Active_TF, '0') AS Active_TF, {", ".join(REPORT_TS_NAMES)}
  FROM stacked WHERE geometry IS NOT NULL
)"""

_ALL_CTES = (f"{BASE},{LICENSE_STATUS_CTE},{BUSINESS_NAMES_CTE},{LICENSE_PROFILE_CTE},{UNIVERSE_CTE},"
             f"{LINK_CTE},{SHARE_CTE},{TIMELINESS_CTE},{SUMMARY_CTE},{INVESTIGATION_SUMMARY_CTE},"
             f"{VIOLATION_SUMMARY_CTE}")

PROPERTY_UNIVERSE_SQL = f"{_ALL_CTES} SELECT * FROM pu"

_PRIORITY_COLS = [p.replace(" ", "_") for p in _PRIORITIES]

REPORT_CTE = f"""
report AS (
  SELECT pu.*,
         coalesce(cs.number_complaints, 0) AS number_complaints, coalesce(cs.perc_311, 0.0) AS perc_311,
         coalesce(cs.no_investigation, 0) AS no_investigation,
         coalesce(cs.number_complaints_investigated, 0) AS number_complaints_investigated,
         cs.mean_time_to_investigation,
         coalesce(cs.number_complaints_resolved, 0) AS number_complaints_resolved,
         coalesce(cs.no_resolution, 0) AS no_resolution,
         cs.time_to_resolution,
         coalesce(isum.overall_num_investigations, 0) AS overall_num_investigations,
         {", ".join(f"coalesce(vsum.{p}, 0) AS {p}" for p in _PRIORITY_COLS)},
         coalesce(vsum.total_violations, 0) AS total_violations
  FROM pu
  LEFT JOIN cs ON cs.opa_account_num = pu.opa_account_num
  LEFT JOIN isum ON isum.opa_account_num = pu.opa_account_num
  LEFT JOIN vsum ON vsum.opa_account_num = pu.opa_account_num
)"""

REPORT_CTES = f"{_ALL_CTES},{REPORT_CTE}"

PROPERTY_REPORT_SQL = f"{REPORT_CTES} SELECT * FROM report"

_BY_ACCOUNT_MEASURES = ("Active", "Closed", "Expired", "Inactive", "Revoked", "number_complaints", "perc_311",
                        "no_investigation", "number_complaints_investigated", "mean_time_to_investigation",
                        "number_complaints_resolved", "no_resolution", "time_to_resolution",
                        "overall_num_investigations", "total_violations")

BY_ACCOUNT_CTE = f"""
acct AS (
  SELECT r.opa_account_num, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT opa_owner) AS BIGINT) AS owners,
         CAST(count(DISTINCT geometry) AS BIGINT) AS locations, any_value(c.kind) AS kind,
         {", ".join(f"any_value({m}) AS {m}" for m in _BY_ACCOUNT_MEASURES)}
  FROM report r LEFT JOIN cohort c ON c.opa_account_num = r.opa_account_num
  GROUP BY r.opa_account_num
)"""

PROPERTY_REPORT_BY_ACCOUNT_SQL = f"{REPORT_CTES},{BY_ACCOUNT_CTE} SELECT * FROM acct"


# Citywide license views.

LICENSE_STATUS_BY_TYPE_SQL = f"""WITH {LICENSE_EXTRACT_CTE}
SELECT licensetype, licensestatus, CAST(count(*) AS BIGINT) AS licenses,
       CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts
FROM le GROUP BY licensetype, licensestatus"""

ACTIVE_LICENSE_PAST_EXPIRY_SQL = f"""WITH {LICENSE_EXTRACT_CTE}
SELECT le.cartodb_id, b.opa_account_num, b.licensetype, b.expirationdate,
       CAST(floor((epoch_us({_AS_OF}) - epoch_us(b.expirationdate)) / {_DAY_US}) AS BIGINT) AS days_overdue
FROM le JOIN business_licenses b ON b.cartodb_id = le.cartodb_id
WHERE le.licensestatus = 'Active' AND b.expirationdate IS NOT NULL AND b.expirationdate < {_AS_OF}"""

OWNER_PORTFOLIO_SQL = f"""WITH {LICENSE_EXTRACT_CTE}
SELECT upper(trim(opa_owner, ' ')) AS owner, CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS licenses,
       CAST(count(*) FILTER (WHERE licensestatus = 'Active') AS BIGINT) AS active_licenses,
       CAST(count(DISTINCT licensetype) AS BIGINT) AS types
FROM le WHERE opa_owner IS NOT NULL AND trim(opa_owner, ' ') <> ''
GROUP BY 1"""

LICENSE_ISSUANCE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', initialissuedate) AS DATE) AS month, licensetype,
       CAST(count(*) AS BIGINT) AS licenses, CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts
FROM business_licenses
WHERE licensetype IN ({_list(LICENSE_TYPES)}) AND initialissuedate IS NOT NULL
GROUP BY 1, 2"""

# Complaint views over the cohort.

MONTHLY_COMPLAINT_TREND_SQL = f"""{BASE}
SELECT CAST(date_trunc('month', complaintdate) AS DATE) AS month, complaintcodename,
       CAST(count(*) AS BIGINT) AS complaints, CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts
FROM cc GROUP BY 1, 2"""

COMPLAINT_CODE_MIX_SQL = f"""{BASE}
SELECT complaintcodename, CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE opa_account_num IN (SELECT opa_account_num FROM cohort)) AS BIGINT)
         AS cohort_complaints,
       100.0 * count(*) FILTER (WHERE opa_account_num IN (SELECT opa_account_num FROM cohort)) / count(*)
         AS cohort_share
FROM ce GROUP BY complaintcodename"""

UNINVESTIGATED_COMPLAINTS_SQL = f"""{BASE}
SELECT cartodb_id, opa_account_num, complaintcodename, complaintdate,
       CAST(floor((epoch_us({_AS_OF}) - epoch_us(complaintdate)) / {_DAY_US}) AS BIGINT) AS age_days
FROM cc
WHERE initialinvestigation_date IS NULL AND complaintdate <= {_AS_OF} - INTERVAL 30 DAY"""

INVESTIGATION_DELAY_HISTOGRAM_SQL = f"""{BASE}
SELECT CAST(least(floor((epoch_us(initialinvestigation_date) - epoch_us(complaintdate)) / {_DAY_US}), 60)
            AS BIGINT) AS delay_days,
       CAST(count(*) AS BIGINT) AS complaints
FROM cc WHERE initialinvestigation_date >= complaintdate GROUP BY 1"""

COMPLAINT_RESOLUTION_BY_CODE_SQL = f"""{BASE}
SELECT complaintcodename, CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(complaintresolution_date) AS BIGINT) AS resolved,
       avg((epoch_us(complaintresolution_date) - epoch_us(complaintdate)) / {_DAY_US}) AS mean_days_to_resolution,
       median((epoch_us(complaintresolution_date) - epoch_us(complaintdate)) / {_DAY_US})
         AS median_days_to_resolution
FROM cc GROUP BY complaintcodename"""

APPROX_TOP_COMPLAINT_CODES_SQL = f"""WITH {COMPLAINT_EXTRACT_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, complaintcodename) AS BIGINT) AS rank,
       complaintcodename, CAST(count(*) AS BIGINT) AS complaints
FROM ce GROUP BY complaintcodename
ORDER BY rank LIMIT 10"""

# Violation views.

VIOLATIONS_CURRENT_CTE = """
vc AS (
  SELECT violationnumber, cartodb_id, opa_account_num, casenumber, caseprioritydesc, violationstatus,
         casecreateddate, violationresolutiondate
  FROM violations
  QUALIFY row_number() OVER (PARTITION BY violationnumber ORDER BY cartodb_id DESC) = 1
)"""

VIOLATIONS_CURRENT_SQL = f"WITH {VIOLATIONS_CURRENT_CTE} SELECT * FROM vc"

VIOLATION_PRIORITY_BY_YEAR_SQL = f"""WITH {VIOLATIONS_CURRENT_CTE}
SELECT CAST(year(casecreateddate) AS INTEGER) AS year, caseprioritydesc,
       CAST(count(DISTINCT violationnumber) AS BIGINT) AS violations,
       CAST(count(DISTINCT opa_account_num) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE violationstatus = 'OPEN') AS BIGINT) AS open_violations
FROM vc WHERE casecreateddate IS NOT NULL GROUP BY 1, 2"""

OPEN_VIOLATION_BACKLOG_SQL = f"""{BASE},{VIOLATIONS_CURRENT_CTE}
SELECT opa_account_num, CAST(count(*) AS BIGINT) AS open_violations, min(casecreateddate) AS oldest_open,
       CAST(floor((epoch_us({_AS_OF}) - epoch_us(min(casecreateddate))) / {_DAY_US}) AS BIGINT) AS oldest_age_days
FROM vc
WHERE casecreateddate >= {_SINCE} AND violationstatus = 'OPEN'
  AND opa_account_num IN (SELECT opa_account_num FROM cohort)
GROUP BY opa_account_num"""

REPEAT_VIOLATION_ACCOUNTS_SQL = f"""{BASE},{VIOLATIONS_CURRENT_CTE}
SELECT opa_account_num, CAST(count(DISTINCT year(casecreateddate)) AS BIGINT) AS years,
       CAST(count(DISTINCT violationnumber) AS BIGINT) AS violations,
       CAST(min(year(casecreateddate)) AS INTEGER) AS first_year,
       CAST(max(year(casecreateddate)) AS INTEGER) AS last_year
FROM vc
WHERE casecreateddate >= {_SINCE} AND opa_account_num IN (SELECT opa_account_num FROM cohort)
GROUP BY opa_account_num HAVING count(DISTINCT year(casecreateddate)) >= 3"""

VIOLATION_COHORT_SHARE_SQL = f"""{BASE},{VIOLATIONS_CURRENT_CTE}
SELECT caseprioritydesc, CAST(count(*) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE opa_account_num IN (SELECT opa_account_num FROM cohort)) AS BIGINT)
         AS cohort_violations,
       100.0 * count(*) FILTER (WHERE opa_account_num IN (SELECT opa_account_num FROM cohort)) / count(*)
         AS cohort_share
FROM vc WHERE casecreateddate >= {_SINCE} GROUP BY caseprioritydesc"""

ACCOUNT_ENFORCEMENT_HISTORY_SQL = f"""{BASE},{VIOLATION_SUMMARY_CTE},
yc AS (SELECT opa_account_num, year(complaintdate) AS year, count(*) AS n FROM cc GROUP BY 1, 2),
yi AS (
  SELECT opa_account_num, year(investigationcompleted) AS year, count(*) AS n FROM case_investigations
  WHERE investigationcompleted >= {_LOOKBACK} AND opa_account_num IN (SELECT opa_account_num FROM cohort)
  GROUP BY 1, 2
),
yv AS (
  SELECT opa_account_num, year(casecreateddate) AS year, count(*) AS n FROM violations
  WHERE casecreateddate >= {_SINCE} AND opa_account_num IN (SELECT opa_account_num FROM vsum)
  GROUP BY 1, 2
),
keys AS (SELECT opa_account_num, year FROM yc UNION SELECT opa_account_num, year FROM yi
         UNION SELECT opa_account_num, year FROM yv)
SELECT k.opa_account_num, CAST(k.year AS INTEGER) AS year, CAST(coalesce(yc.n, 0) AS BIGINT) AS complaints,
       CAST(coalesce(yi.n, 0) AS BIGINT) AS investigations, CAST(coalesce(yv.n, 0) AS BIGINT) AS violations
FROM keys k
LEFT JOIN yc ON yc.opa_account_num = k.opa_account_num AND yc.year = k.year
LEFT JOIN yi ON yi.opa_account_num = k.opa_account_num AND yi.year = k.year
LEFT JOIN yv ON yv.opa_account_num = k.opa_account_num AND yv.year = k.year"""

# Landing and validation.

SERVICE_REQUESTS_CURRENT_SQL = """
SELECT service_request_id, cartodb_id, status, service_name, requested_datetime, updated_datetime,
       closed_datetime, address, geometry
FROM public_cases_fc
QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY updated_datetime DESC, cartodb_id DESC) = 1"""

DUPLICATE_REQUEST_AUDIT_SQL = """
SELECT service_request_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT status) AS BIGINT) AS statuses,
       min(updated_datetime) AS first_update, max(updated_datetime) AS last_update
FROM public_cases_fc GROUP BY service_request_id HAVING count(*) > 1"""

_BAD = "({c} IS NOT NULL AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NULL)"

DATA_QUALITY_COUNTS_SQL = f"""
SELECT 'business_licenses' AS table_name, 'null_account' AS "check",
       CAST(count(*) FILTER (WHERE opa_account_num IS NULL) AS BIGINT) AS rows FROM business_licenses
UNION ALL SELECT 'business_licenses', 'null_geometry', count(*) FILTER (WHERE geometry IS NULL) FROM business_licenses
UNION ALL SELECT 'business_licenses', 'retired_parcel', count(*) FILTER (WHERE parcel_id_num = 'RETIRED')
  FROM business_licenses
UNION ALL SELECT 'public_cases_fc', 'repeated_request', count(*) - count(DISTINCT service_request_id)
  FROM public_cases_fc
UNION ALL SELECT 'complaints', 'repeated_row', count(*) - count(DISTINCT cartodb_id) FROM complaints
UNION ALL SELECT 'complaints', 'null_account', count(*) FILTER (WHERE opa_account_num IS NULL) FROM complaints
UNION ALL SELECT 'complaints', 'bad_date_text',
  count(*) FILTER (WHERE {_BAD.format(c='complaintdate')} OR {_BAD.format(c='initialinvestigation_date')}
                   OR {_BAD.format(c='complaintresolution_date')}) FROM complaints
UNION ALL SELECT 'case_investigations', 'null_account', count(*) FILTER (WHERE opa_account_num IS NULL)
  FROM case_investigations
UNION ALL SELECT 'case_investigations', 'null_completed', count(*) FILTER (WHERE investigationcompleted IS NULL)
  FROM case_investigations
UNION ALL SELECT 'violations', 'null_account', count(*) FILTER (WHERE opa_account_num IS NULL) FROM violations
UNION ALL SELECT 'violations', 'null_created', count(*) FILTER (WHERE casecreateddate IS NULL) FROM violations
UNION ALL SELECT 'violations', 'null_priority', count(*) FILTER (WHERE caseprioritydesc IS NULL) FROM violations"""

_TS = "try_strptime({c}, '%Y-%m-%dT%H:%M:%S')"

COMPLAINTS_LANDING_SQL = f"""
SELECT DISTINCT ON (cartodb_id) cartodb_id, objectid, complaintnumber, {_TS.format(c='complaintdate')} AS complaintdate,
       complaintcode, complaintcodename, complaintstatus, complaintresolution,
       {_TS.format(c='complaintresolution_date')} AS complaintresolution_date,
       {_TS.format(c='initialinvestigation_date')} AS initialinvestigation_date,
       ticket_num_311, opa_account_num, opa_owner, address, zip, systemofrecord, council_district, posse_jobid,
       geometry
FROM complaints
WHERE {_TS.format(c='complaintdate')} IS NOT NULL
  AND NOT {_BAD.format(c='initialinvestigation_date')} AND NOT {_BAD.format(c='complaintresolution_date')}"""

# Streams, stated by their final result once all rows have arrived.

STREAM_OPEN_REQUESTS_BY_SERVICE_SQL = f"""WITH cur AS ({SERVICE_REQUESTS_CURRENT_SQL})
SELECT service_name, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open_requests
FROM cur GROUP BY service_name"""

STREAM_VIOLATION_WEEKLY_COUNTS_SQL = """
SELECT CAST(date_trunc('week', casecreateddate) AS DATE) AS week, caseprioritydesc,
       CAST(count(DISTINCT violationnumber) AS BIGINT) AS violations
FROM violations WHERE casecreateddate IS NOT NULL GROUP BY 1, 2"""

STREAM_INDICATOR_ALERTS_SQL = f"""{BASE}
SELECT opa_account_num, min(cartodb_id) AS first_complaint_id, arg_min(complaintdate, cartodb_id) AS first_complaint_date,
       CAST(count(*) AS BIGINT) AS indicator_complaints
FROM ce
WHERE complaintcodename IN ({_list(INDICATOR_CODES)}) AND opa_account_num IN (SELECT opa_account_num FROM flagged)
GROUP BY opa_account_num"""

# Report deliveries.

REPORT_SNAPSHOT_REFRESH_SQL = f"{REPORT_CTES} SELECT *, DATE '2025-01-01' AS snapshot_date FROM report"

_MERC = "6378137.0"

PROPERTY_REPORT_GEOJSON_SQL = f"""{REPORT_CTES}
SELECT * REPLACE (
  CASE WHEN geometry IS NULL OR abs(geometry.y) >= 90 THEN NULL ELSE struct_pack(
    x := {_MERC} * radians(geometry.x), y := {_MERC} * ln(tan(pi() / 4 + radians(geometry.y) / 2))) END AS geometry)
FROM report"""


# Tract views. A point is inside a tract when a ray toward +x crosses its
# edges an odd number of times; here every (point, edge) pair is tested.

EDGES_CTE = """
tract_rings AS (SELECT geoid, unnest(rings) AS ring FROM census_tracts),
ring_vertices AS (SELECT geoid, ring, unnest(range(1, len(ring) + 1)) AS i FROM tract_rings),
edges AS (SELECT geoid, ring[i] AS a, ring[(i % len(ring)) + 1] AS b FROM ring_vertices)"""


def _place(points: str, key: str, name: str) -> str:
    """CTE ``name``(key columns, geoid): the smallest tract containing each point of ``points``."""
    bare = key.replace("p.", "")
    return f"""
{name}_hits AS (
  SELECT {key}, e.geoid, count(*) AS crossings
  FROM {points} p JOIN edges e
    ON ((e.a.y > p.y) <> (e.b.y > p.y)) AND p.x < e.a.x + (p.y - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y)
  GROUP BY {key}, e.geoid
),
{name} AS (SELECT {bare}, min(geoid) AS geoid FROM {name}_hits WHERE crossings % 2 = 1 GROUP BY {bare})"""


_REPORT_POINTS = """
rpts AS (SELECT DISTINCT opa_account_num, geometry.x AS x, geometry.y AS y FROM report)"""

ASSIGN_CTE = f"""{_REPORT_POINTS},{_place("rpts", "p.opa_account_num, p.x, p.y", "rplaced")},
assigned AS (
  SELECT r.opa_account_num, r.x, r.y, pl.geoid FROM rpts r
  LEFT JOIN rplaced pl ON pl.opa_account_num = r.opa_account_num AND pl.x = r.x AND pl.y = r.y
),
placed AS (
  SELECT opa_account_num, geoid FROM assigned
  QUALIFY row_number() OVER (PARTITION BY opa_account_num ORDER BY x, y) = 1
),
placed_ok AS (SELECT * FROM placed WHERE geoid IS NOT NULL)"""

AREA_CTES = f"{REPORT_CTES},{BY_ACCOUNT_CTE},{EDGES_CTE},{ASSIGN_CTE}"

ASSIGN_TRACT_SQL = f"{AREA_CTES} SELECT * FROM assigned"

ROLLUP_CTE = """
rollup AS (
  SELECT t.geoid,
         CAST(coalesce(s.properties, 0) AS BIGINT) AS properties,
         CAST(coalesce(s.licensed_properties, 0) AS BIGINT) AS licensed_properties,
         CAST(coalesce(s.flagged_properties, 0) AS BIGINT) AS flagged_properties,
         CAST(coalesce(s.licenses, 0) AS BIGINT) AS licenses,
         CAST(coalesce(s.complaints, 0) AS BIGINT) AS complaints,
         CAST(coalesce(s.investigations, 0) AS BIGINT) AS investigations,
         CAST(coalesce(s.violations, 0) AS BIGINT) AS violations
  FROM census_tracts t LEFT JOIN (
    SELECT p.geoid, count(*) AS properties, count(*) FILTER (WHERE a.kind = 'licensed') AS licensed_properties,
           count(*) FILTER (WHERE a.kind = 'flagged') AS flagged_properties,
           sum(a.Active + a.Closed + a.Expired + a.Inactive + a.Revoked) AS licenses,
           sum(a.number_complaints) AS complaints, sum(a.overall_num_investigations) AS investigations,
           sum(a.total_violations) AS violations
    FROM placed_ok p JOIN acct a ON a.opa_account_num = p.opa_account_num GROUP BY p.geoid
  ) s ON s.geoid = t.geoid
)"""

TRACT_ROLLUP_SQL = f"{AREA_CTES},{ROLLUP_CTE} SELECT * FROM rollup"

DEMOGRAPHICS_CTE = """
demo AS (
  SELECT r.*, c.total_population,
         CASE WHEN c.total_population > 0 THEN 100.0 * c.white_alone / c.total_population END AS pct_white,
         CASE WHEN c.total_population > 0 THEN 100.0 * c.black_alone / c.total_population END AS pct_black,
         CASE WHEN c.total_population > 0 THEN 100.0 * c.asian_alone / c.total_population END AS pct_asian,
         CASE WHEN c.total_population > 0 THEN 100.0 * c.hispanic_any_race / c.total_population END AS pct_hispanic,
         CASE WHEN c.median_household_income >= 0 THEN c.median_household_income END AS median_household_income,
         CASE WHEN c.total_population > 0 THEN 1000.0 * r.properties / c.total_population END AS properties_per_1000
  FROM rollup r LEFT JOIN tract_census c ON c.geoid = r.geoid
)"""

TRACT_DEMOGRAPHICS_SQL = f"{AREA_CTES},{ROLLUP_CTE},{DEMOGRAPHICS_CTE} SELECT * FROM demo"

RESPONSE_CTE = """
resp AS (
  SELECT p.geoid,
         CAST(count(a.mean_time_to_investigation) AS BIGINT) AS investigation_accounts,
         avg(a.mean_time_to_investigation) AS mean_investigation_days,
         median(a.mean_time_to_investigation) AS median_investigation_days,
         CAST(count(a.time_to_resolution) AS BIGINT) AS resolution_accounts,
         avg(a.time_to_resolution) AS mean_resolution_days,
         median(a.time_to_resolution) AS median_resolution_days
  FROM placed_ok p JOIN acct a ON a.opa_account_num = p.opa_account_num GROUP BY p.geoid
)"""

AREA_RESPONSE_TIMES_SQL = f"{AREA_CTES},{RESPONSE_CTE} SELECT * FROM resp"

_CORR_VARS = ("properties", "complaints", "investigations", "violations", "mean_investigation_days",
              "mean_resolution_days", "pct_white", "pct_black", "pct_hispanic", "median_household_income")


def _corr_pairs() -> str:
    parts = []
    for i, a in enumerate(_CORR_VARS):
        for b in _CORR_VARS[i + 1:]:
            ya, xb = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_count({ya}, {xb}) >= 2 AND regr_sxx({ya}, {xb}) > 0 AND regr_syy({ya}, {xb}) > 0 "
                f"THEN regr_sxy({ya}, {xb}) / sqrt(regr_sxx({ya}, {xb}) * regr_syy({ya}, {xb})) END AS r, "
                f"CAST(regr_count({ya}, {xb}) AS BIGINT) AS n FROM tract_rows")
    return "\nUNION ALL ".join(parts)


TRACT_ROWS_CTE = """
tract_rows AS (
  SELECT d.*, r.mean_investigation_days, r.median_investigation_days, r.mean_resolution_days,
         r.median_resolution_days
  FROM demo d LEFT JOIN resp r ON r.geoid = d.geoid
)"""

CORRELATION_MATRIX_SQL = (f"{AREA_CTES},{ROLLUP_CTE},{DEMOGRAPHICS_CTE},{RESPONSE_CTE},{TRACT_ROWS_CTE}\n"
                          f"{_corr_pairs()}")

_PROPERTY_MAP_VARS = ("number_complaints", "perc_311", "mean_time_to_investigation", "time_to_resolution",
                      "overall_num_investigations", "total_violations")

PROPERTY_MAP_LAYER_SQL = f"""{AREA_CTES}
SELECT opa_account_num, x, y, variable, value FROM (
  SELECT r.opa_account_num, r.x, r.y, {", ".join(f"CAST(a.{v} AS DOUBLE) AS {v}" for v in _PROPERTY_MAP_VARS)}
  FROM rpts r JOIN acct a ON a.opa_account_num = r.opa_account_num
) UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(_PROPERTY_MAP_VARS)}))"""

_TRACT_MAP_VARS = ("properties", "complaints", "investigations", "violations", "pct_white", "pct_black",
                   "pct_hispanic", "median_household_income", "mean_investigation_days", "mean_resolution_days")

TRACT_MAP_LAYER_SQL = f"""{AREA_CTES},{ROLLUP_CTE},{DEMOGRAPHICS_CTE},{RESPONSE_CTE},{TRACT_ROWS_CTE}
SELECT t.geoid, t.rings, u.variable, u.value FROM census_tracts t JOIN (
  SELECT geoid, variable, value FROM (
    SELECT geoid, {", ".join(f"CAST({v} AS DOUBLE) AS {v}" for v in _TRACT_MAP_VARS)} FROM tract_rows
  ) UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(_TRACT_MAP_VARS)}))
) u ON u.geoid = t.geoid"""

TRACT_LICENSE_DENSITY_SQL = f"""WITH {LICENSE_EXTRACT_CTE},{EDGES_CTE},
lpts AS (SELECT cartodb_id, opa_account_num, geometry.x AS x, geometry.y AS y FROM le
         WHERE licensestatus = 'Active' AND geometry IS NOT NULL),
{_place("lpts", "p.cartodb_id", "lplaced")[1:]},
agg AS (
  SELECT pl.geoid, count(*) AS active_licenses, count(DISTINCT l.opa_account_num) AS accounts
  FROM lplaced pl JOIN lpts l ON l.cartodb_id = pl.cartodb_id GROUP BY pl.geoid
)
SELECT t.geoid, CAST(coalesce(agg.active_licenses, 0) AS BIGINT) AS active_licenses,
       CAST(coalesce(agg.accounts, 0) AS BIGINT) AS accounts,
       CASE WHEN c.total_population > 0 THEN 1000.0 * coalesce(agg.active_licenses, 0) / c.total_population END
         AS per_1000
FROM census_tracts t LEFT JOIN agg ON agg.geoid = t.geoid LEFT JOIN tract_census c ON c.geoid = t.geoid"""

SERVICE_REQUESTS_BY_TRACT_SQL = f"""WITH cur AS ({SERVICE_REQUESTS_CURRENT_SQL}),{EDGES_CTE},
spts AS (SELECT service_request_id, service_name, status, geometry.x AS x, geometry.y AS y FROM cur
         WHERE service_name IN ({_list(SERVICE_NAMES)}) AND requested_datetime >= {_LOOKBACK}
           AND geometry IS NOT NULL),
{_place("spts", "p.service_request_id", "splaced")[1:]}
SELECT pl.geoid, s.service_name, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE s.status = 'Open') AS BIGINT) AS open_requests
FROM splaced pl JOIN spts s ON s.service_request_id = pl.service_request_id
GROUP BY pl.geoid, s.service_name"""

COMPLAINTS_PER_CAPITA_BY_TRACT_SQL = f"""WITH {COMPLAINT_EXTRACT_CTE},{EDGES_CTE},
cpts AS (SELECT cartodb_id, complaintcodename, geometry.x AS x, geometry.y AS y FROM ce WHERE geometry IS NOT NULL),
{_place("cpts", "p.cartodb_id", "cplaced")[1:]},
agg AS (
  SELECT pl.geoid, count(*) AS complaints,
         count(*) FILTER (WHERE c.complaintcodename IN ({_list(INDICATOR_CODES)})) AS indicator_complaints
  FROM cplaced pl JOIN cpts c ON c.cartodb_id = pl.cartodb_id GROUP BY pl.geoid
)
SELECT t.geoid, CAST(coalesce(agg.complaints, 0) AS BIGINT) AS complaints,
       CAST(coalesce(agg.indicator_complaints, 0) AS BIGINT) AS indicator_complaints,
       CASE WHEN c.total_population > 0 THEN 1000.0 * coalesce(agg.complaints, 0) / c.total_population END
         AS per_1000
FROM census_tracts t LEFT JOIN agg ON agg.geoid = t.geoid LEFT JOIN tract_census c ON c.geoid = t.geoid"""


COMPLAINT_ENFORCEMENT_OUTCOMES_SQL = f"""{BASE},
inv AS (SELECT c.cartodb_id AS id, min(ROW(i.investigationcompleted, i.cartodb_id)) AS e FROM cc c JOIN case_investigations i
        ON i.opa_account_num = c.opa_account_num AND i.investigationcompleted >= c.complaintdate GROUP BY 1),
vio AS (SELECT c.cartodb_id AS id, min(ROW(v.casecreateddate, v.cartodb_id)) AS e FROM cc c JOIN violations v
        ON v.opa_account_num = c.opa_account_num AND v.casecreateddate >= c.complaintdate GROUP BY 1)
SELECT c.cartodb_id AS complaint_id, c.opa_account_num, c.complaintdate, inv.e[2] AS investigation_id,
       inv.e[1] AS investigationcompleted, vio.e[2] AS violation_id, vio.e[1] AS casecreateddate
FROM cc c LEFT JOIN inv ON inv.id = c.cartodb_id LEFT JOIN vio ON vio.id = c.cartodb_id"""

COMPLAINTS_OUTSIDE_LICENSE_SQL = f"""{BASE},
held AS (SELECT opa_account_num, initialissuedate AS s, expirationdate AS e FROM business_licenses
         WHERE licensetype IN ({_list(LICENSE_TYPES)})),
past AS (SELECT c.cartodb_id, max(h.e) AS last_expiration FROM cc c JOIN held h
         ON h.opa_account_num = c.opa_account_num AND h.e < c.complaintdate GROUP BY 1)
SELECT c.cartodb_id, c.opa_account_num, c.complaintcodename, c.complaintdate, p.last_expiration,
       (epoch_us(c.complaintdate) - epoch_us(p.last_expiration)) // {_DAY_US} AS days_since_expiration
FROM cc c LEFT JOIN past p ON p.cartodb_id = c.cartodb_id
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.opa_account_num = c.opa_account_num AND h.s <= c.complaintdate
                  AND (h.e IS NULL OR h.e >= c.complaintdate))"""

SERVICE_REQUESTS_NEAR_PROPERTIES_SQL = f"""{_ALL_CTES},cur AS ({SERVICE_REQUESTS_CURRENT_SQL}),
req AS (SELECT service_request_id, service_name, status, radians(geometry.x) AS x, radians(geometry.y) AS y FROM cur
        WHERE service_name IN ({_list(SERVICE_NAMES)}) AND requested_datetime >= {_LOOKBACK}
          AND geometry.x IS NOT NULL AND geometry.y IS NOT NULL),
loc AS (SELECT DISTINCT opa_account_num, radians(geometry.x) AS x, radians(geometry.y) AS y FROM pu),
near AS (SELECT DISTINCT l.opa_account_num, r.service_request_id, r.service_name, r.status FROM loc l JOIN req r
         ON r.y BETWEEN l.y - 0.0001 AND l.y + 0.0001
         WHERE 2 * {_MERC} * asin(sqrt(sin((r.y - l.y) / 2) ** 2 + cos(r.y) * cos(l.y) * sin((r.x - l.x) / 2) ** 2)) <= 100)
SELECT opa_account_num, service_name, count(*) AS requests, count(*) FILTER (WHERE status = 'Open') AS open_requests
FROM near GROUP BY 1, 2"""

INVESTIGATION_WAIT_BY_INCOME_SQL = f"""{BASE},{EDGES_CTE},
cpts AS (SELECT cartodb_id, geometry.x AS x, geometry.y AS y FROM cc WHERE geometry IS NOT NULL),
{_place("cpts", "p.cartodb_id", "cplaced")[1:]},
quarters AS (
  SELECT geoid, CAST(ceil(4 * row_number() OVER (ORDER BY median_household_income, geoid) / count(*) OVER ()) AS INT) AS quarter
  FROM census_tracts JOIN tract_census USING (geoid) WHERE median_household_income >= 0),
waits AS (
  SELECT q.quarter, coalesce(c.initialinvestigation_date <= {_AS_OF}, false) AS done,
         (epoch_us(CASE WHEN c.initialinvestigation_date <= {_AS_OF} THEN c.initialinvestigation_date ELSE {_AS_OF} END)
          - epoch_us(c.complaintdate)) // {_DAY_US} AS day
  FROM cc c JOIN cplaced p ON p.cartodb_id = c.cartodb_id JOIN quarters q ON q.geoid = p.geoid
  WHERE c.complaintdate <= {_AS_OF}
    AND (c.initialinvestigation_date IS NULL OR c.initialinvestigation_date >= c.complaintdate)),
steps AS (
  SELECT d.quarter, d.day, count(*) AS at_risk, count(*) FILTER (WHERE w.done AND w.day = d.day) AS investigated
  FROM (SELECT DISTINCT quarter, day FROM waits WHERE done) d JOIN waits w ON w.quarter = d.quarter AND w.day >= d.day
  GROUP BY 1, 2)
SELECT quarter, day, at_risk, investigated,
       (SELECT product(1 - e.investigated / e.at_risk) FROM steps e WHERE e.quarter = s.quarter AND e.day <= s.day) AS waiting_share
FROM steps s"""

_ADDRESS = "nullif(upper(trim(regexp_replace(address, '\\s+', ' ', 'g'))), '')"
_ACCOUNT_TABLES = ("business_licenses", "complaints", "case_investigations", "violations")

MISSING_ACCOUNT_RECOVERY_SQL = f"""WITH known AS ({" UNION ".join(
    f"SELECT {_ADDRESS} AS place, opa_account_num AS a FROM {t} WHERE regexp_full_match(opa_account_num, '[0-9]{{9}}')"
    for t in _ACCOUNT_TABLES)}),
todo AS (SELECT 'public_cases_fc' AS table_name, cartodb_id, {_ADDRESS} AS place FROM public_cases_fc UNION ALL {" UNION ALL ".join(
    f"SELECT DISTINCT '{t}', cartodb_id, {_ADDRESS} FROM {t} WHERE coalesce(trim(opa_account_num), '') = ''"
    for t in _ACCOUNT_TABLES)})
SELECT t.table_name, t.cartodb_id, count(DISTINCT k.a) AS accounts,
       CASE WHEN count(DISTINCT k.a) = 1 THEN min(k.a) END AS opa_account_num
FROM todo t LEFT JOIN known k ON k.place = t.place GROUP BY 1, 2"""

_HOT_SPOT_COLUMNS = ("properties", "complaints", "investigations", "violations")

TRACT_HOT_SPOTS_SQL = f"""{AREA_CTES},{ROLLUP_CTE},{RESPONSE_CTE},
vals AS ({" UNION ALL ".join(f"SELECT geoid, '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM rollup" for c in _HOT_SPOT_COLUMNS)}
  UNION ALL SELECT geoid, 'mean_investigation_days', mean_investigation_days FROM resp
  WHERE mean_investigation_days IS NOT NULL),
corners AS (SELECT geoid, ring, unnest(ring) AS p, generate_subscripts(ring, 1) AS i
            FROM (SELECT geoid, unnest(rings) AS ring FROM census_tracts)),
sides AS (SELECT geoid, least(p, ring[i + 1]) AS a, greatest(p, ring[i + 1]) AS b FROM corners
          WHERE i < len(ring) AND p != ring[i + 1]),
beside AS (SELECT DISTINCT s.geoid, t.geoid AS other FROM sides s JOIN sides t ON s.a = t.a AND s.b = t.b AND s.geoid != t.geoid),
pairs AS (SELECT v.variable, v.geoid, o.value FROM vals v JOIN beside b ON b.geoid = v.geoid
          JOIN vals o ON o.geoid = b.other AND o.variable = v.variable),
sums AS (SELECT v.geoid, v.variable, v.value, count(p.value) AS k, v.value + coalesce(sum(p.value), 0) AS t
         FROM vals v LEFT JOIN pairs p ON p.geoid = v.geoid AND p.variable = v.variable GROUP BY v.geoid, v.variable, v.value),
city AS (SELECT variable, count(*) AS n, avg(value) AS m, stddev_pop(value) AS s FROM vals GROUP BY 1)
SELECT geoid, variable, value, k AS neighbours,
       CASE WHEN s > 0 AND k + 1 < n THEN (t - (k + 1) * m) / (s * sqrt((n * (k + 1) - (k + 1) * (k + 1)) / (n - 1))) END AS z
FROM sums JOIN city USING (variable)"""

PROPERTY_REPORT_FOUND_PRIORITIES_SQL = f"""{REPORT_CTES},
v AS (SELECT * FROM violations WHERE casecreateddate >= {_SINCE} AND opa_account_num IN (SELECT opa_account_num FROM report)),
t AS (SELECT opa_account_num, count(*) AS total_violations FROM v GROUP BY 1)
SELECT opa_account_num, caseprioritydesc, count(*) AS violations, any_value(total_violations) AS total_violations
FROM v JOIN t USING (opa_account_num) WHERE caseprioritydesc IS NOT NULL GROUP BY 1, 2"""

PROPERTY_TIMELINE_SQL = f"""{BASE},{VIOLATIONS_CURRENT_CTE},
said AS (SELECT DISTINCT cartodb_id, opa_account_num, complaintcodename, try_strptime(complaintdate, '%Y-%m-%dT%H:%M:%S') AS said_at
         FROM complaints WHERE complaintcodename NOT IN ({_list(EXCLUDED_CODES)})),
ev AS (SELECT opa_account_num, initialissuedate AS event_time, 'license' AS event, cartodb_id AS source_id, licensetype AS detail
       FROM business_licenses WHERE licensetype IN ({_list(LICENSE_TYPES)})
       UNION ALL SELECT opa_account_num, said_at, 'complaint', cartodb_id, complaintcodename FROM said
       UNION ALL SELECT opa_account_num, investigationcompleted, 'investigation', cartodb_id, investigationtype FROM case_investigations
       UNION ALL SELECT opa_account_num, casecreateddate, 'violation', cartodb_id, caseprioritydesc FROM vc)
SELECT e.opa_account_num, row_number() OVER (PARTITION BY e.opa_account_num ORDER BY event_time, event, source_id) AS position,
       event_time, event, source_id, detail,
       (SELECT count(*) FROM vc WHERE vc.opa_account_num = e.opa_account_num AND vc.casecreateddate <= e.event_time
        AND (vc.violationresolutiondate IS NULL OR vc.violationresolutiondate > e.event_time)) AS open_violations
FROM ev e SEMI JOIN cohort USING (opa_account_num) WHERE event_time IS NOT NULL"""
