"""The report built from the remote service equals the one built from its tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import types as T

from parcelwatch.config import DEFAULT
from parcelwatch.plans.remote_report import remote_property_report, remote_report_run
from parcelwatch.plans.report import property_report_query
from parcelwatch.session import ship_package
from parcelwatch.sinks.pointer import current
from parcelwatch.sources.remote import CitySqlBatchReader, CitySqlReader, IdRange
from parcelwatch.sources.tables import CITY_TABLES, SCHEMAS, table_path
from tests.compare import spark_rows

POINT_SQL = "CASE WHEN geometry IS NOT NULL THEN to_json({'type': 'Point', 'coordinates': [geometry.x, geometry.y]}) END"


def table_service(url: str, sql: str) -> dict:
    """A stand-in for the service that answers from the tables in folder ``url``."""
    with duckdb.connect() as con:
        for t in CITY_TABLES:
            con.execute(f"CREATE VIEW {t} AS FROM read_parquet('{table_path(url, t)}')")
        found = con.execute(sql)
        names = [c[0] for c in found.description]
        return {"rows": [{n: v.isoformat() if isinstance(v, dt.date) else v for n, v in zip(names, row)} for row in found.fetchall()]}


def test_remote_report_equals_the_report_of_its_tables(spark, sf0001, tmp_path):
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    options = {"transport": "tests.test_remote_report:table_service", "geometry_sql": POINT_SQL, "partitions": 2}
    # none of the listed priorities, so that each must be found
    cfg = DEFAULT.with_priorities([])
    remote = remote_property_report(spark, sf0001, str(tmp_path / "landed"), cfg, find_priorities=True, **options)
    local = property_report_query(spark, sf0001)
    assert set(remote.columns) == set(local.columns)
    rows = spark_rows(local)
    assert spark_rows(remote.select(*local.columns)) == rows and len(rows) > 0


CONDITIONS = {"business_licenses": ("licensetype", "mostrecentissuedate"), "public_cases_fc": ("service_name", "requested_datetime"),
              "complaints": ("complaintcodename", "complaintdate"), "case_investigations": ("investigationcompleted",),
              "violations": ("casecreateddate",)}


def strict_service(url: str, sql: str) -> dict:
    """``table_service`` in short pages, if the request states the table's conditions and the folder holds no file ``down``."""
    table = next(t for t in CITY_TABLES if f'FROM "{t}"' in sql)
    if os.path.exists(os.path.join(url, "down")) or any(f'"{c}"' not in sql.partition("WHERE")[2] for c in CONDITIONS[table]):
        raise ConnectionError(sql)
    answer = table_service(url, sql)
    return {"rows": answer["rows"][:700]}


def test_a_failed_run_leaves_the_one_before(spark, sf0001, tmp_path):
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    service = tmp_path / "service"
    service.mkdir()
    for t in CITY_TABLES:
        os.symlink(table_path(sf0001, t), service / f"{t}.parquet")
    options = {"transport": "tests.test_remote_report:strict_service", "geometry_sql": POINT_SQL, "partitions": 2}
    folder, want = str(tmp_path / "out"), spark_rows(property_report_query(spark, sf0001))
    assert spark_rows(remote_report_run(spark, str(service), folder, **options)) == want
    place = current(spark, folder)
    (service / "down").touch()
    with pytest.raises(Exception, match="ConnectionError"):
        remote_report_run(spark, str(service), folder, **options)
    assert current(spark, folder) == place and spark_rows(spark.read.parquet(f"{place}/report")) == want


REPEATED_IDS = [(1, "a"), (2, "b"), (2, "c"), (2, "c"), (2, "d"), (3, "e"), (5, "f"), (5, "g")]


def repeated_ids_service(url: str, sql: str) -> dict:
    """A stand-in for the service with one small table, that sends three rows at most."""
    with duckdb.connect() as con:
        con.execute("CREATE TABLE notes (cartodb_id BIGINT, note VARCHAR)")
        con.executemany("INSERT INTO notes VALUES (?, ?)", REPEATED_IDS)
        found = con.execute(sql)
        names = [c[0] for c in found.description]
        return {"rows": [dict(zip(names, row)) for row in found.fetchmany(3)]}


@pytest.mark.parametrize("page_size", [1, 2, 100])
def test_pages_that_end_between_rows_of_one_id_lose_none(page_size):
    options = {"table": "notes", "transport": "tests.test_remote_report:repeated_ids_service", "page_size": str(page_size), "partitions": "2"}
    reader = CitySqlReader(options, T.StructType().add("cartodb_id", T.LongType()).add("note", T.StringType()))
    assert sorted(row for part in reader.partitions() for row in reader.read(part)) == REPEATED_IDS


def large_service(url: str, sql: str) -> dict:
    """A made-up service of a table with a million rows."""
    return {"rows": [{"lo": 1, "hi": 1_000_000, "n": 1_000_000}]}


def test_a_large_remote_table_is_cut_into_ranges_of_a_few_pages():
    options = {"table": "violations", "transport": "tests.test_remote_report:large_service", "partitions": "4", "page_size": "1000"}
    ranges = CitySqlReader(options, SCHEMAS["violations"]).partitions()
    assert len(ranges) == 200 and all(r.hi - r.lo < 5000 for r in ranges)
    assert ranges[0].lo == 1 and ranges[-1].hi == 1_000_000 and all(a.hi + 1 == b.lo for a, b in zip(ranges, ranges[1:]))


REQUESTS: list[str] = []


def counted_service(url: str, sql: str) -> dict:
    """A made-up service of 5,000 notes that keeps the requests it gets."""
    REQUESTS.append(sql)
    with duckdb.connect() as con:
        con.execute("CREATE TABLE notes AS SELECT i AS cartodb_id, 'note ' || i AS note FROM range(5000) t(i)")
        found = con.execute(sql)
        names = [c[0] for c in found.description]
        return {"rows": [dict(zip(names, row)) for row in found.fetchall()]}


def test_a_page_takes_one_request():
    options = {"table": "notes", "transport": "tests.test_remote_report:counted_service", "page_size": "1000", "partitions": "1"}
    reader = CitySqlReader(options, T.StructType().add("cartodb_id", T.LongType()).add("note", T.StringType()))
    (whole,) = reader.partitions()
    REQUESTS.clear()
    assert sorted(reader.read(whole)) == sorted((i, f"note {i}") for i in range(5000))
    # five pages, the few rows that they overlap by, and the number of these
    assert len(REQUESTS) <= 7


ODD_LICENSES = [
    {"cartodb_id": 1, "licensenum": 17, "initialissuedate": "2020-01-02T03:04:05Z", "geometry": '{"type": "Point", "coordinates": [-75, 40.5]}'},
    {"cartodb_id": 2, "opa_account_num": None, "initialissuedate": "2020-01-02T03:04:05.000006+02:00", "geometry": {"type": "Point", "coordinates": None}},
    {"cartodb_id": 2, "numberofunits": "3", "initialissuedate": None, "geometry": None},
]


def odd_service(url: str, sql: str) -> dict:
    """A made-up service whose few rows come with nulls, missing columns, time zones and numbers as text."""
    return {"rows": [{"n": len(ODD_LICENSES)}] if "count(*)" in sql else ODD_LICENSES}


def test_batches_hold_the_values_of_the_rows():
    options = {"table": "business_licenses", "transport": "tests.test_remote_report:odd_service"}
    schema = SCHEMAS["business_licenses"]
    (batch,) = CitySqlBatchReader(options, schema).read(IdRange(1, 2))
    rows = [dict(zip(schema.names, row)) for row in CitySqlReader(options, schema).read(IdRange(1, 2))]
    points = [r.pop("geometry") for r in rows]
    assert [{k: v for k, v in r.items() if v is not None} for r in rows] == [
        {"cartodb_id": 1, "licensenum": "17", "initialissuedate": dt.datetime(2020, 1, 2, 3, 4, 5)},
        {"cartodb_id": 2, "initialissuedate": dt.datetime(2020, 1, 2, 1, 4, 5, 6)}, {"cartodb_id": 2, "numberofunits": 3}]
    assert points == [(-75.0, 40.5), None, None]
    assert batch.drop_columns(["geometry"]).to_pylist() == rows and batch["geometry"].to_pylist() == [{"x": -75.0, "y": 40.5}, None, None]
    assert list(CitySqlBatchReader(options, schema).read(IdRange(0, -1))) == []
