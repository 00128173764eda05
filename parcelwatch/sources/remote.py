"""Reading a city table from a remote SQL-over-HTTP service as a Spark data source.

``spark.read.format("city_sql")`` asks the service for one table. Filters
that Spark pushes down (comparisons, IN, null tests) become the SQL WHERE
clause, so the service filters at the source; the rest are handed back to
Spark. The id range of the table is split into partitions of a few pages each, so that
a request never searches more of the table than that, and each
partition is fetched on an executor page by page with keyset pagination
(``id >= last ORDER BY id LIMIT n``), which stays fast however deep the page.
Ids may repeat: the rows of a page's last id come again with the next page, as the
page may have ended between them. Only an id that fills a page is asked for on its own.
As a service may answer with fewer rows than asked for, a short page is the last one only
if the service counts no more rows.

The wire format is JSON ``{"rows": [{column: value, ...}, ...]}`` with the
point column as a GeoJSON geometry object (or its text). The transport that
sends one SQL text and returns that JSON is replaceable (option
``transport`` = ``"module:function"``), so executors import it by name.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition,
    IsNotNull, IsNull, LessThan, LessThanOrEqual, Not,
)
from pyspark.sql.pandas.types import to_arrow_schema

from parcelwatch.session import ship_package
from parcelwatch.sources.tables import SCHEMAS

FORMAT = "city_sql"
#: Pages of a partition, about, in a table of more rows than the partitions asked for hold at that size.
PAGES = 5
#: Rows of an Arrow batch, as many as Spark makes of tuples by default.
BATCH_ROWS = 10_000


def http_transport(url: str, sql: str, timeout: float = 120.0) -> dict:
    """GET ``url?q=<sql>&format=json`` and decode the JSON answer."""
    query = urllib.parse.urlencode({"q": sql, "format": "json"})
    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _load_transport(spec: str | None):
    if not spec:
        return http_transport
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def sql_literal(value) -> str:
    """A SQL literal for a pushed filter value; text quotes are doubled."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return "TIMESTAMP '" + value.isoformat(sep=" ") + "'"
    if isinstance(value, dt.date):
        return "DATE '" + value.isoformat() + "'"
    return "'" + str(value).replace("'", "''") + "'"


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def filter_sql(f: Filter, columns: set[str]) -> str | None:
    """SQL for one pushed filter, or None when the service cannot evaluate it."""
    def col(attr) -> str | None:
        return _quote(attr[0]) if len(attr) == 1 and attr[0] in columns else None

    binary = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
    for cls, op in binary.items():
        if isinstance(f, cls):
            c = col(f.attribute)
            return None if c is None else f"{c} {op} {sql_literal(f.value)}"
    if isinstance(f, In):
        c = col(f.attribute)
        return None if c is None or not f.value else f"{c} IN ({', '.join(sql_literal(v) for v in f.value)})"
    if isinstance(f, IsNull):
        c = col(f.attribute)
        return None if c is None else f"{c} IS NULL"
    if isinstance(f, IsNotNull):
        c = col(f.attribute)
        return None if c is None else f"{c} IS NOT NULL"
    if isinstance(f, Not):
        inner = filter_sql(f.child, columns)
        return None if inner is None else f"NOT ({inner})"
    return None


def _timestamp(value) -> dt.datetime:
    ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _point(value) -> tuple[float, float] | None:
    geom = json.loads(value) if isinstance(value, str) else value
    coords = geom.get("coordinates") if geom else None
    return (float(coords[0]), float(coords[1])) if coords else None


def _parser(dtype: T.DataType) -> Callable:
    """The function that turns the service's values, other than null, into values of ``dtype``."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return _timestamp
    if isinstance(dtype, T.StructType) and [f.name for f in dtype.fields] == ["x", "y"]:
        return _point
    return {T.LongType: int, T.DoubleType: float, T.StringType: str}.get(type(dtype), lambda value: value)


class IdRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class CitySqlReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.url = options.get("url", "")
        self.table = options["table"]
        self.id_col = options.get("id_column", "cartodb_id")
        self.geometry_col = options.get("geometry_column", "geometry")
        self.geometry_sql = options.get("geometry_sql", "ST_AsGeoJSON(the_geom)")
        self.page_size = int(options.get("page_size", "10000"))
        self.num_partitions = int(options.get("partitions", "8"))
        self.transport_spec = options.get("transport")
        self.extra_where = options.get("where")
        self.schema = schema
        self.pushed: list[str] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        columns = {f.name for f in self.schema.fields if f.name != self.geometry_col}
        for f in filters:
            sql = filter_sql(f, columns)
            if sql is None:
                yield f
            else:
                self.pushed.append(sql)

    def _where(self) -> list[str]:
        clauses = list(self.pushed)
        if self.extra_where:
            clauses.append(f"({self.extra_where})")
        return clauses

    def _select_list(self) -> str:
        parts = []
        for f in self.schema.fields:
            if f.name == self.geometry_col:
                parts.append(f"{self.geometry_sql} AS {_quote(f.name)}")
            else:
                parts.append(_quote(f.name))
        return ", ".join(parts)

    def partitions(self) -> Sequence[InputPartition]:
        transport = _load_transport(self.transport_spec)
        where = " AND ".join(self._where()) or "TRUE"
        idc = _quote(self.id_col)
        rows = transport(self.url, f"SELECT min({idc}) AS lo, max({idc}) AS hi, count(*) AS n FROM {_quote(self.table)} "
                                   f"WHERE {where}")["rows"]
        lo, hi = (rows[0]["lo"], rows[0]["hi"]) if rows else (None, None)
        if lo is None:
            return [IdRange(0, -1)]
        lo, hi = int(lo), int(hi)
        wanted = max(self.num_partitions, -(-int(rows[0].get("n") or 0) // (PAGES * self.page_size)))
        n = max(1, min(wanted, hi - lo + 1))
        step = (hi - lo + 1 + n - 1) // n
        return [IdRange(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(n)]

    def read(self, partition: IdRange) -> Iterator[tuple]:
        if partition.hi < partition.lo:
            return
        transport = _load_transport(self.transport_spec)
        idc = _quote(self.id_col)
        columns = [(f.name, _parser(f.dataType)) for f in self.schema.fields]
        every_column = ", ".join(str(i + 1) for i in range(len(columns)))

        def answer(what: str, clauses: Sequence[str], rest: str = "") -> list[dict]:
            return transport(self.url, f"SELECT {what} FROM {_quote(self.table)} WHERE {' AND '.join([*self._where(), *clauses])}{rest}")["rows"]

        def page(*clauses: str, order: str, offset: int = 0) -> list[dict]:
            return answer(self._select_list(), clauses, f" ORDER BY {order} LIMIT {self.page_size}" + (f" OFFSET {offset}" if offset else ""))

        def parsed(r: dict) -> tuple:
            return tuple(None if (value := r.get(name)) is None else parse(value) for name, parse in columns)

        after, upto, full = f"{idc} >= {partition.lo}", f"{idc} <= {partition.hi}", self.page_size
        while rows := page(after, upto, order=idc):
            if len(rows) < full:
                # the last page, unless the service answers with fewer rows than asked for
                if int(answer("count(*) AS n", (after, upto))[0].get("n") or 0) == len(rows):
                    yield from map(parsed, rows)
                    return
                full = len(rows)
            last = int(rows[-1][self.id_col])
            if int(rows[0][self.id_col]) != last:
                yield from (parsed(r) for r in rows if int(r[self.id_col]) != last)
                after = f"{idc} >= {last}"
                continue
            offset = 0
            while rows := page(f"{idc} = {last}", order=every_column, offset=offset):
                yield from map(parsed, rows)
                offset += len(rows)
            after = f"{idc} > {last}"


class CitySqlBatchReader(CitySqlReader):
    """Reads the same rows as Arrow batches, which Spark takes as they are; it would convert each value of a tuple once more."""

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        rows, schema = super().read(partition), to_arrow_schema(self.schema)
        while some := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)], schema=schema)


class CitySqlDataSource(DataSource):
    """``spark.read.format("city_sql").option("table", ...).load()``; schema from the declared tables."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return SCHEMAS[self.options["table"]]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return CitySqlBatchReader(dict(self.options), schema)


def register(spark: SparkSession, ship: bool = True) -> None:
    """Registers the source and enables filter pushdown into Python data sources.

    With ``ship`` the package is sent to executors (not needed where it is
    installed on the cluster).
    """
    if ship:
        ship_package(spark, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(CitySqlDataSource)


def read_remote_table(spark: SparkSession, url: str, table: str, transport: str | None = None,
                      partitions: int = 8, page_size: int = 10000, **options: str):
    """The remote table as a DataFrame; apply ``where``/``select`` to push filters and prune."""
    register(spark)
    reader = (spark.read.format(FORMAT).option("url", url).option("table", table)
              .option("partitions", str(partitions)).option("page_size", str(page_size)))
    if transport:
        reader = reader.option("transport", transport)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
