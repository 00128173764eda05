"""Density clusters of points on the globe (DBSCAN), on top of the grid distance join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.geo import EARTH_RADIUS_M
from parcelwatch.operators.components import bipartite_components
from parcelwatch.operators.spatial import pairs_within
from parcelwatch.session import materialize


def density_clusters(sites: DataFrame, site: str, radius_m: float, min_sites: int) -> DataFrame:
    """Adds ``close_sites``, ``core`` and ``cluster_id`` to each site (``site``, ``x``, ``y``).

    ``close_sites`` counts the sites within ``radius_m``, the site itself included; a core has
    ``min_sites`` of them or more. Cores in reach of each other, directly or by way of others, form a cluster named
    after its smallest core; other sites join the smallest cluster that has a core in reach, if any.
    Sites at one point share its answer, so a crowded point is compared once. The comparisons grow with
    the pairs of different points in reach, but no pair is kept: they are summed up where they are found. Cores in one
    grid cell of half the radius are all in reach of each other, so only cells are linked.
    """
    spots = materialize(sites.groupBy("x", "y").agg(F.min(site).alias("spot"), F.count(F.lit(1)).alias("n")))
    others = spots.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("n").alias("others"))
    counts = pairs_within(spots, others, radius_m).groupBy("x", "y", "spot").agg(F.sum("others").alias("close_sites"))
    counts = materialize(counts.withColumn("core", F.col("close_sites") >= min_sites))

    side = max(math.degrees(radius_m / EARTH_RADIUS_M) / 2, 1e-9)
    cell = [F.floor(F.col(c) / side).alias(f"_{c}") for c in ("x", "y")]
    cores = counts.where("core").select("x", "y", "spot", *cell)
    cores = materialize(cores.join(cores.groupBy("_x", "_y").agg(F.min("spot").alias("cell")), ["_x", "_y"]).select("x", "y", "spot", "cell"))
    # every core reaches itself, so two cells in reach share a right-hand node
    links = pairs_within(cores.select("x", "y", "cell"), cores.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("cell").alias("other")), radius_m)
    named = cores.join(bipartite_components(links, "cell", "other", "cluster_id"), "cell").select("x", "y", "spot", "cluster_id")
    named = materialize(named)
    reached = pairs_within(counts.where("NOT core").select("x", "y", "spot"), named.select(F.col("x").alias("px"), F.col("y").alias("py"), "cluster_id"), radius_m)
    joined = named.select("spot", "cluster_id").unionByName(reached.groupBy("spot").agg(F.min("cluster_id").alias("cluster_id")))
    answers = counts.join(joined, "spot", "left").drop("spot", "core")
    return sites.join(answers, ["x", "y"]).select(site, "x", "y", "close_sites", (F.col("close_sites") >= min_sites).alias("core"), "cluster_id")
