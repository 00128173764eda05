"""A hand-worked report on a few built rows, covering the easy-to-get-wrong cases.

Retired parcels, null parcels and owners, inclusive look-back start, repeated
names in license order, the per-owner row product, request versions counting
twice, investigations dated before filing, negative resolution times rounded
toward minus infinity, and totals that include violations without a priority.
"""

from __future__ import annotations

import datetime as dt

import pytest

from parcelwatch.config import ReportConfig
from parcelwatch.plans import report
from parcelwatch.sources.tables import SCHEMAS

AS_OF = ReportConfig(as_of=dt.date(2023, 1, 1))
H, M, J = "Hazardous Materials", "Motor Vehicle Repair / Retail Mobile Dispensing", "Auto Wrecking / Junk Yard"


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def pt(x, y):
    return None if x is None else (x, y)


LICENSES = [  # cartodb_id, account, owner, name, address, point, type, status, parcel, issued
    (1, "A", "O1", "Ace", "1 Oak", pt(-75.1, 40.0), H, "Active", "p1", "2022-01-01"),
    (2, "A", "O1", None, "1 Oak", pt(-75.1, 40.0), J, "Expired", None, "2019-01-02"),
    (3, "A", "O1", "Ace", "1 Oak", pt(-75.1, 40.0), H, "Active", "p1", "2021-01-01"),
    (4, "A", "O1", "Old", "1 Oak", pt(-75.1, 40.0), H, "Closed", "p1", "2019-01-01"),
    (5, "B", "O2", "Bolt", "2 Elm", pt(-75.2, 39.9), H, "Inactive", "p2", "2022-01-01"),
    (6, "B", "O3", "Axle", "2 Elm", pt(-75.2, 39.9), J, "Revoked", "p2", "2022-01-01"),
    (7, "C", "O4", "Cog", "3 Ash", pt(-75.15, 39.95), H, "Active", "RETIRED", "2022-01-01"),
    (8, "D", "O5", "Dent", "4 Fir", None, H, "Active", "p4", "2022-01-01"),
    (9, "E", None, "Edge", "5 Yew", pt(-75.05, 40.05), H, "Closed", "p5", "2022-01-01"),
    (10, None, "O6", "Lost", "6 Bay", pt(-75.0, 40.1), H, "Active", "p6", "2022-01-01"),
    (11, "F", "O7", "Flat", "7 Gum", pt(-75.25, 39.9), "Rental", "Active", "p7", "2022-01-01"),
]

REQUESTS = [  # cartodb_id, request id, service, requested
    (1, 101, "Illegal Dumping", "2022-01-01"),
    (2, 102, "Illegal Dumping", "2022-05-01"),
    (3, 102, "Abandoned Vehicle", "2022-05-01"),
    (4, 103, "Street Light Outage", "2022-02-01"),
]

COMPLAINTS = [  # cartodb_id, account, owner, address, point, code, ticket, filed, investigated, resolved
    (1, "A", "O1", "1 Oak", pt(-75.1, 40.0), "SCRAP YARD", "101", "2022-01-01T00:00:00", "2022-01-03T00:00:00",
     "2022-01-11T00:00:00"),
    (2, "A", "O1", "1 Oak", pt(-75.1, 40.0), "OTHER", "103", "2022-02-01T00:00:00", "2022-02-04T12:00:00", None),
    (3, "A", "O1", "1 Oak", pt(-75.1, 40.0), "OTHER", None, "2022-03-01T00:00:00", "2022-02-28T00:00:00",
     "2022-02-26T00:00:00"),
    (4, "A", "O1", "1 Oak", pt(-75.1, 40.0), "OTHER", None, "2022-04-01T00:00:00", None, None),
    (5, "A", "O1", "1 Oak", pt(-75.1, 40.0), "NO HEAT", None, "2022-04-01T00:00:00", None, None),
    (6, "A", "O1", "1 Oak", pt(-75.1, 40.0), None, None, "2022-04-01T00:00:00", None, None),
    (7, "C", "O4", "3 Ash", pt(-75.15, 39.95), "ILLEGAL BUSINESS", "102", "2022-05-01T12:00:00",
     "2022-05-01T12:00:00", "2022-05-01T00:00:00"),
    (8, "F", "O7", "7 Gum", pt(-75.25, 39.9), "OTHER", None, "2022-06-01T00:00:00", None, None),
    (9, None, "O6", "6 Bay", pt(-75.0, 40.1), "SCRAP YARD", None, "2022-06-01T00:00:00", None, None),
    (10, "E", None, "5 Yew", pt(-75.05, 40.05), "OTHER", None, "2022-07-01T00:00:00", "2022-07-01T12:00:00", None),
    (11, "E", None, "5 Yew", pt(-75.05, 40.05), "OTHER", None, "2022-08-01T00:00:00", "2022-08-02T18:00:00", None),
]

INVESTIGATIONS = [(1, "A", "2022-01-03"), (2, "A", "2022-02-04"), (3, "A", None), (4, "B", "2020-01-01"),
                  (5, "C", "2018-06-01"), (6, "F", "2022-06-02")]

VIOLATIONS = [(1, "A", "STANDARD", "2018-01-01"), (2, "A", "HAZARDOUS", "2022-01-03"), (3, "A", None, "2022-01-03"),
              (4, "A", "STANDARD", "2017-12-31"), (5, "C", None, "2022-05-02"), (6, "F", "UNSAFE", "2022-06-02")]


def _write(spark, folder, name, cols, rows):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(cols, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    _write(spark, folder, "business_licenses",
           ["cartodb_id", "opa_account_num", "opa_owner", "business_name", "address", "geometry", "licensetype",
            "licensestatus", "parcel_id_num", "mostrecentissuedate"],
           [(*r[:9], ts(r[9])) for r in LICENSES])
    _write(spark, folder, "public_cases_fc", ["cartodb_id", "service_request_id", "service_name", "requested_datetime"],
           [(*r[:3], ts(r[3])) for r in REQUESTS])
    _write(spark, folder, "complaints",
           ["cartodb_id", "opa_account_num", "opa_owner", "address", "geometry", "complaintcodename", "ticket_num_311",
            "complaintdate", "initialinvestigation_date", "complaintresolution_date"], COMPLAINTS)
    _write(spark, folder, "case_investigations", ["cartodb_id", "opa_account_num", "investigationcompleted"],
           [(*r[:2], ts(r[2])) for r in INVESTIGATIONS])
    _write(spark, folder, "violations", ["cartodb_id", "opa_account_num", "caseprioritydesc", "casecreateddate"],
           [(*r[:3], ts(r[3])) for r in VIOLATIONS])
    return folder


def test_hand_worked_report(spark, golden_dir):
    rows = [r.asDict() for r in report.build_report(spark, golden_dir, AS_OF).collect()]
    by_account: dict[str, list[dict]] = {}
    for r in rows:
        by_account.setdefault(r["opa_account_num"], []).append(r)
    assert sorted(by_account) == ["A", "B", "C", "E"]
    assert [len(by_account[a]) for a in "ABCE"] == [1, 4, 1, 1]

    a = by_account["A"][0]
    assert (a["opa_owner"], a["business_name"], a["Active_TF"]) == ("O1", "Ace, NA, Ace", "Active")
    assert (a["Active"], a["Expired"], a["Closed"]) == (2, 1, 0)
    assert (a["Hazardous_Materials_Active"], a["Auto_Wrecking_Junk_Yard_Expired"]) == (2, 1)
    assert (a["number_complaints"], a["perc_311"]) == (4, 25.0)
    assert (a["no_investigation"], a["number_complaints_investigated"], a["mean_time_to_investigation"]) == (1, 2, 2)
    assert (a["number_complaints_resolved"], a["no_resolution"], a["time_to_resolution"]) == (2, 2, 3)
    assert a["overall_num_investigations"] == 2
    assert (a["HAZARDOUS"], a["STANDARD"], a["UNSAFE"], a["total_violations"]) == (1, 1, 0, 3)

    b = by_account["B"]
    assert sorted((r["opa_owner"], r["Hazardous_Materials_Inactive"], r["Auto_Wrecking_Junk_Yard_Revoked"])
                  for r in b) == [("O2", 0, 1), ("O2", 1, 0), ("O3", 0, 1), ("O3", 1, 0)]
    assert {(r["business_name"], r["Active_TF"], r["Inactive"], r["Revoked"]) for r in b} == {
        ("Bolt, Axle", "Not Active", 1, 1)}
    assert {(r["number_complaints"], r["perc_311"], r["mean_time_to_investigation"], r["time_to_resolution"],
             r["overall_num_investigations"]) for r in b} == {(0, 0.0, None, None, 1)}

    c = by_account["C"][0]
    assert (c["opa_owner"], c["business_name"], c["Active_TF"], c["Active"]) == ("O4", "0", "0", 0)
    assert (c["number_complaints"], c["perc_311"]) == (2, 100.0)
    assert (c["number_complaints_investigated"], c["mean_time_to_investigation"], c["time_to_resolution"]) == (1, 0, -1)
    assert (c["overall_num_investigations"], c["total_violations"]) == (0, 0)

    e = by_account["E"][0]
    assert (e["opa_owner"], e["business_name"], e["Active_TF"], e["Closed"]) == ("0", "Edge", "Not Active", 1)
    assert (e["number_complaints"], e["perc_311"], e["number_complaints_investigated"]) == (2, 0.0, 2)
    assert (e["mean_time_to_investigation"], e["time_to_resolution"], e["no_resolution"]) == (1, None, 2)


def test_report_columns_are_fixed(spark, golden_dir):
    df = report.build_report(spark, golden_dir, AS_OF)
    assert df.columns == report.report_columns(AS_OF)
    assert len(df.columns) == 41
