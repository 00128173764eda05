"""Declared schemas of the city tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps a weekly run
stable when a delivery adds, drops or retypes a column: unknown columns are
ignored, and a missing column reads as null instead of breaking the plan.
Parquet still prunes columns and receives pushed filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "business_licenses": _schema(
        ("cartodb_id", _L), ("objectid", _L), ("licensenum", _S), ("opa_account_num", _S),
        ("opa_owner", _S), ("business_name", _S), ("address", _S), ("zip", _S),
        ("parcel_id_num", _S), ("licensetype", _S), ("licensestatus", _S),
        ("initialissuedate", _TS), ("mostrecentissuedate", _TS), ("expirationdate", _TS),
        ("rentalcategory", _S), ("numberofunits", _L), ("owneroccupied", _S),
        ("ownercontact1name", _S), ("ownercontact1city", _S), ("council_district", _S),
        ("posse_jobid", _S), ("geometry", POINT),
    ),
    "public_cases_fc": _schema(
        ("cartodb_id", _L), ("objectid", _L), ("service_request_id", _L), ("status", _S),
        ("status_notes", _S), ("service_name", _S), ("service_code", _S),
        ("agency_responsible", _S), ("service_notice", _S), ("requested_datetime", _TS),
        ("updated_datetime", _TS), ("expected_datetime", _TS), ("closed_datetime", _TS),
        ("address", _S), ("zipcode", _S), ("media_url", _S), ("geometry", POINT),
    ),
    "complaints": _schema(
        ("cartodb_id", _L), ("objectid", _L), ("complaintnumber", _S), ("complaintdate", _S),
        ("complaintcode", _S), ("complaintcodename", _S), ("complaintstatus", _S),
        ("complaintresolution", _S), ("complaintresolution_date", _S),
        ("initialinvestigation_date", _S), ("ticket_num_311", _S), ("opa_account_num", _S),
        ("opa_owner", _S), ("address", _S), ("zip", _S), ("systemofrecord", _S),
        ("council_district", _S), ("posse_jobid", _S), ("geometry", POINT),
    ),
    "case_investigations": _schema(
        ("cartodb_id", _L), ("objectid", _L), ("addressobjectid", _L), ("casenumber", _S),
        ("casetype", _S), ("casepriority", _S), ("investigationtype", _S),
        ("investigationcompleted", _TS), ("investigationstatus", _S), ("opa_account_num", _S),
        ("address", _S), ("systemofrecord", _S), ("posse_jobid", _S), ("geometry", POINT),
    ),
    "violations": _schema(
        ("cartodb_id", _L), ("objectid", _L), ("addresskey", _L), ("opa_account_num", _S),
        ("address", _S), ("zip", _S), ("casenumber", _S), ("casecreateddate", _TS),
        ("casecompleteddate", _TS), ("caseprioritydesc", _S), ("violationnumber", _S),
        ("violationcode", _S), ("violationcodetitle", _S), ("violationdate", _TS),
        ("violationstatus", _S), ("violationresolutiondate", _TS), ("opa_owner", _S),
        ("geometry", POINT),
    ),
    "census_tracts": _schema(("geoid", _S), ("tract_name", _S), ("aland", _L), ("rings", RINGS)),
    "tract_census": _schema(
        ("geoid", _S), ("total_population", _L), ("white_alone", _L), ("black_alone", _L),
        ("asian_alone", _L), ("hispanic_any_race", _L), ("median_household_income", _L),
        ("households", _L),
    ),
}

CITY_TABLES = ("business_licenses", "public_cases_fc", "complaints", "case_investigations", "violations")


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one city or census table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class CityTables:
    """Lazily opened city tables under one folder; each is read at most once per plan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    @property
    def business_licenses(self) -> DataFrame:
        return self["business_licenses"]

    @property
    def public_cases_fc(self) -> DataFrame:
        return self["public_cases_fc"]

    @property
    def complaints(self) -> DataFrame:
        return self["complaints"]

    @property
    def case_investigations(self) -> DataFrame:
        return self["case_investigations"]

    @property
    def violations(self) -> DataFrame:
        return self["violations"]

    @property
    def census_tracts(self) -> DataFrame:
        return self["census_tracts"]

    @property
    def tract_census(self) -> DataFrame:
        return self["tract_census"]
