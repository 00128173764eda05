"""CSV and GeoJSON writers, and a reader that parses written CSV back.

Both writers produce any number of files, one per task, so publishing scales
with the cluster. GeoJSON is written as FeatureCollections of bounded size
(one per shard), each labelled with its coordinate reference system.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwatch.functions.geo import point_wkt

FEATURES_PER_FILE = 5_000


def write_csv(df: DataFrame, path: str, labels: Mapping[str, str] | None = None,
              geometry: str | None = "geometry") -> None:
    """Overwrites ``path`` with header CSV files; the point column becomes WKT text.

    Nulls are empty fields; text holding a comma, quote or line break is
    quoted, with quotes doubled. Leading and trailing blanks stay.
    """
    labels = labels or {}
    cols = []
    for name in df.columns:
        c = point_wkt(name) if name == geometry else F.col(name)
        cols.append(c.alias(labels.get(name, name)))
    (df.select(*cols).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quote", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_text(spark, path: str, names: list[str]) -> DataFrame:
    """Reads written CSV back with every column as text under the given names."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", True).option("enforceSchema", True).csv(path))


def _crs_member(epsg: int) -> str:
    return '"crs":{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::' + str(epsg) + '"}}'


def feature_json(df: DataFrame, geometry: str = "geometry", labels: Mapping[str, str] | None = None) -> DataFrame:
    """One column ``feature``: each row as a GeoJSON Feature text, nulls kept as JSON null."""
    labels = labels or {}
    props = F.struct(*[F.col(c).alias(labels.get(c, c)) for c in df.columns if c != geometry])
    p = F.col(geometry)
    geom = F.when(p.isNotNull(), F.struct(
        F.lit("Point").alias("type"), F.array(p.getField("x"), p.getField("y")).alias("coordinates")))
    feature = F.struct(F.lit("Feature").alias("type"), geom.alias("geometry"), props.alias("properties"))
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson(df: DataFrame, path: str, epsg: int, geometry: str = "geometry",
                  labels: Mapping[str, str] | None = None, features_per_file: int = FEATURES_PER_FILE) -> int:
    """Overwrites ``path`` with GeoJSON FeatureCollection files; returns the number of shards.

    Rows are dealt round-robin into shards of about ``features_per_file``
    features (Spark sorts before a round-robin split, so a retried task deals
    the same rows again); each shard becomes one FeatureCollection in its own
    file. Repeated identical features are spread like any others, so no task
    ever holds more than one file's text.
    """
    rows = df.count()
    shards = max(1, math.ceil(rows / features_per_file))
    features = feature_json(df, geometry, labels).repartition(shards).withColumn(
        "shard", F.spark_partition_id())
    head = '{"type":"FeatureCollection",' + _crs_member(epsg) + ',"features":['
    collections = features.groupBy("shard").agg(
        F.concat(F.lit(head), F.concat_ws(",", F.collect_list("feature")), F.lit("]}")).alias("value"))
    collections.write.mode("overwrite").partitionBy("shard").text(path)
    return shards

