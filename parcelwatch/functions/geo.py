"""Point geometry as column expressions, without a geometry library.

Points are ``STRUCT<x DOUBLE, y DOUBLE>`` (longitude, latitude in degrees,
EPSG:4326). Polygons are arrays of rings, each an array of points; the first
ring is the outer boundary and later rings are holes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.functions.columns import col

EARTH_RADIUS_M = 6378137.0  # WGS 84 semi-major axis, the sphere of Web Mercator


def point(x: Column | str, y: Column | str) -> Column:
    """A point struct, null as a whole when either coordinate is null."""
    x, y = col(x), col(y)
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(F.struct(x.alias("x"), y.alias("y")))


def to_web_mercator(p: Column | str) -> Column:
    """Projects a degree point to EPSG:3857 metres; null at or beyond the poles."""
    p = col(p)
    lon, lat = p.getField("x"), p.getField("y")
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon)
    y = F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    inside = (F.abs(lat) < 90) & lon.isNotNull() & lat.isNotNull()
    return F.when(p.isNotNull() & inside, F.struct(x.alias("x"), y.alias("y")))


def great_circle_m(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    """Metres between two points in degrees along the sphere, by the haversine formula."""
    x1, y1, x2, y2 = (F.radians(col(c)) for c in (x1, y1, x2, y2))
    half = F.pow(F.sin((y2 - y1) / 2), 2) + F.cos(y1) * F.cos(y2) * F.pow(F.sin((x2 - x1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def point_wkt(p: Column | str) -> Column:
    """'POINT (x y)' text for a point; null stays null."""
    p = col(p)
    return F.concat(
        F.lit("POINT ("), p.getField("x").cast("string"), F.lit(" "), p.getField("y").cast("string"), F.lit(")")
    )


def _ring_crossings(px: Column, py: Column, ring: Column) -> Column:
    """Edges of one ring crossed by a ray from (px, py) toward +x.

    Edge i runs from vertex i to vertex (i + 1) mod n, so open and closed rings
    both work. The half-open test ``(y1 > py) != (y2 > py)`` counts a vertex on
    the ray once; the CASE keeps the division away from horizontal edges.
    """
    n = F.size(ring)

    def crosses(i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        ax, ay, bx, by = a.getField("x"), a.getField("y"), b.getField("x"), b.getField("y")
        straddles = (ay > py) != (by > py)
        return F.when(straddles, px < ax + (py - ay) * (bx - ax) / (by - ay)).otherwise(F.lit(False))

    return F.when(n < 2, F.lit(0)).otherwise(
        F.size(F.filter(F.sequence(F.lit(0), n - 1), crosses))
    )


def point_in_rings(px: Column | str, py: Column | str, rings: Column | str) -> Column:
    """True when a ray from the point crosses the rings an odd number of times.

    Holes and multi-part shapes need no special case: a point in a hole crosses
    both the outer ring and the hole's ring.
    """
    px, py, rings = col(px), col(py), col(rings)
    total = F.aggregate(rings, F.lit(0), lambda acc, ring: acc + _ring_crossings(px, py, ring))
    return (total % 2) == 1


def ring_sides(rings: Column | str) -> Column:
    """The sides of all rings as pairs of points, the smaller point first; sides without length are left out."""
    def sides(ring: Column) -> Column:
        ends = F.transform(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), lambda b, i: F.struct(
            F.least(b, F.element_at(ring, i + 1)).alias("a"), F.greatest(b, F.element_at(ring, i + 1)).alias("b")))
        return F.filter(ends, lambda s: s.getField("a") != s.getField("b"))

    return F.flatten(F.transform(col(rings), sides))


def ring_bounds(rings: Column | str) -> tuple[Column, Column, Column, Column]:
    """(min x, min y, max x, max y) over all vertices of all rings."""
    pts = F.flatten(col(rings))
    xs = F.transform(pts, lambda p: p.getField("x"))
    ys = F.transform(pts, lambda p: p.getField("y"))
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def with_crs(df, column: str, epsg: int):
    """Declares the coordinate reference system of a point column in its metadata; values are unchanged."""
    return df.withMetadata(column, {"crs": f"EPSG:{epsg}", "epsg": epsg})


def crs_of(df, column: str) -> int | None:
    """The EPSG code declared on a point column, if any."""
    return df.schema[column].metadata.get("epsg")
