"""Point-in-polygon assignment and distance joins as grid equi-joins.

Each area's bounding box is cut into square grid cells, and every cell keeps
the list of candidate areas overlapping it, sorted by area id. A point lies in
exactly one cell, so ``point cell == cell`` is an equi-join that returns at
most one row per point; the exact ray-crossing test then runs on that cell's
few candidates, and the first candidate containing the point is the one with
the smallest id. No (point, area) pair outside a shared cell is formed, and
the point rows are never regrouped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.geo import EARTH_RADIUS_M, great_circle_m, point_in_rings, ring_bounds, ring_sides
from parcelwatch.operators.joins import bounded_broadcast

DEFAULT_CELL_DEGREES = 0.005
MAX_BROADCAST_BYTES = 64 * 2**20


def area_cells(areas: DataFrame, id_col: str = "geoid", rings_col: str = "rings",
               cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """(_cx, _cy, _candidates): per grid cell, the areas whose bounding box touches it, by id."""
    x0, y0, x1, y1 = ring_bounds(rings_col)
    size = F.lit(cell)
    boxes = areas.select(
        F.col(id_col).alias("_area"), F.col(rings_col).alias("_rings"),
        F.floor(x0 / size).alias("_x0"), F.floor(x1 / size).alias("_x1"),
        F.floor(y0 / size).alias("_y0"), F.floor(y1 / size).alias("_y1"),
    ).where(F.col("_x0").isNotNull() & F.col("_y0").isNotNull() & F.col("_area").isNotNull())
    cells = (boxes.select("_area", "_rings", F.explode(F.sequence("_x0", "_x1")).alias("_cx"), "_y0", "_y1")
             .select("_area", "_rings", "_cx", F.explode(F.sequence("_y0", "_y1")).alias("_cy")))
    by_id = F.array_sort(
        F.collect_list(F.struct(F.col("_area").alias("id"), F.col("_rings").alias("rings"))),
        lambda a, b: F.when(a.getField("id") < b.getField("id"), -1)
        .when(a.getField("id") > b.getField("id"), 1).otherwise(0),
    )
    return cells.groupBy("_cx", "_cy").agg(by_id.alias("_candidates"))


def assign_area(points: DataFrame, areas: DataFrame, x_col: str = "x", y_col: str = "y",
                id_col: str = "geoid", rings_col: str = "rings", out_col: str = "geoid",
                cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Adds ``out_col``: the smallest id of the areas containing each point, null if none.

    Keeps every row of ``points`` once, in any order. The cell table is
    broadcast only after its size is checked; beyond the bound the join
    is shuffled (and adaptive execution splits a crowded cell).
    """
    size = F.lit(cell)
    corners = F.aggregate("_candidates", F.lit(0), lambda n, c: n + F.size(F.flatten(c.getField("rings"))))
    cells = bounded_broadcast(area_cells(areas, id_col, rings_col, cell), 64 + 32 * corners, MAX_BROADCAST_BYTES)
    px, py = F.col(x_col), F.col(y_col)
    located = points.withColumn("_cx", F.floor(px / size)).withColumn("_cy", F.floor(py / size))
    joined = located.join(cells, ["_cx", "_cy"], "left")
    hits = F.filter(F.col("_candidates"), lambda c: point_in_rings(px, py, c.getField("rings")))
    area = F.try_element_at(hits, F.lit(1)).getField("id")
    return joined.withColumn(out_col, area).select(*[c for c in points.columns if c != out_col], out_col)


def pairs_within(places: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Each row of ``places`` (``x``, ``y``) with each row of ``points`` (``px``, ``py``) within ``radius_m`` metres.

    Distances are great-circle distances. A point lies in one grid cell, and a place is listed in
    every cell that its surroundings touch, so a pair meets in one cell only and no other
    pairs are formed than those of a cell. Longitudes may cross the 180th meridian. Rows without a coordinate pair up with
    nothing.
    """
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9
    columns = max(1, math.floor(360 / max(reach, 1e-4)))
    size = 360 / columns
    # east and west, surroundings reach as far as a circle's widest meridians; all around where they hold a pole
    ratio = F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians("y"))
    across = F.when((F.abs("y") + reach < 90) & (ratio < 1), F.degrees(F.asin(ratio)) + 1e-9).otherwise(180.0)
    first, last = F.floor((F.col("x") - across) / size), F.floor((F.col("x") + across) / size)
    cells = places.where("x IS NOT NULL AND y IS NOT NULL").select(
        "*", F.explode(F.sequence(F.floor((F.col("y") - reach) / size), F.floor((F.col("y") + reach) / size))).alias("_row"),
        F.sequence(first, F.least(last, first + columns - 1)).alias("_columns"),
    ).select("*", F.explode("_columns").alias("_column")).withColumn("_column", F.pmod("_column", F.lit(columns))).drop("_columns")
    located = points.where("px IS NOT NULL AND py IS NOT NULL").select(
        "*", F.floor(F.col("py") / size).alias("_row"), F.pmod(F.floor(F.col("px") / size), F.lit(columns)).alias("_column"))
    return cells.join(located, ["_row", "_column"]).where(great_circle_m("x", "y", "px", "py") <= radius_m).drop("_row", "_column")


def shared_side_neighbours(areas: DataFrame, id_col: str = "geoid", rings_col: str = "rings") -> DataFrame:
    """(``id_col``, ``neighbour``) for every two areas whose rings share a side, in both directions."""
    sides = areas.select(id_col, F.explode(F.array_distinct(ring_sides(rings_col))).alias("_side"))
    others = sides.select(F.col(id_col).alias("neighbour"), "_side")
    return sides.join(others, "_side").where(F.col(id_col) != F.col("neighbour")).select(id_col, "neighbour").distinct()
