"""Reading GeoJSON FeatureCollections into attribute columns plus a point column.

Files are read in parallel, one task per file or per line-delimited
collection; every feature becomes one row with its ``properties`` as columns
and its Point geometry as ``STRUCT<x, y>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def feature_collection_schema(properties: T.StructType) -> T.StructType:
    point = T.StructType([T.StructField("type", T.StringType()),
                          T.StructField("coordinates", T.ArrayType(T.DoubleType()))])
    feature = T.StructType([T.StructField("type", T.StringType()), T.StructField("geometry", point),
                            T.StructField("properties", properties)])
    return T.StructType([T.StructField("type", T.StringType()),
                         T.StructField("features", T.ArrayType(feature))])


def read_geojson(spark: SparkSession, path: str, properties: T.StructType, multi_line: bool = False,
                 geometry: str = "geometry") -> DataFrame:
    """Reads GeoJSON FeatureCollections into the property columns plus a point column.

    With ``multi_line`` each file is one (possibly pretty-printed) collection;
    otherwise each line is a collection, as ``write_geojson`` writes them.
    """
    schema = feature_collection_schema(properties)
    if multi_line:
        docs = spark.read.schema(schema).option("multiLine", True).json(path)
    else:
        docs = spark.read.text(path).select(F.from_json("value", schema).alias("d")).select("d.*")
    feats = docs.select(F.explode("features").alias("f"))
    coords = F.col("f.geometry.coordinates")
    pt = F.when(F.size(coords) >= 2, F.struct(coords[0].alias("x"), coords[1].alias("y")))
    return feats.select("f.properties.*", pt.alias(geometry))
