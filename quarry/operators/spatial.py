"""Points in polygons, joined through grid cells and tested in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J

_RINGS = "array<array<array<double>>>"


def _at(values: Column, i: int) -> Column:
    """An element, or null beyond the end."""
    return F.get(values, F.lit(i))


def polygons(geometry: Column) -> Column:
    """The polygons of a GeoJSON Polygon or MultiPolygon text, each a list of rings.

    The nesting of the coordinates decides which of the two it is.  Anything else is null.
    """
    parsed = J.parse(geometry)
    single = F.try_variant_get(parsed, "$.coordinates[0][0][0]", "double").isNotNull()
    found = F.when(single, F.array(F.try_variant_get(parsed, "$.coordinates", _RINGS))) \
        .otherwise(F.try_variant_get(parsed, "$.coordinates", f"array<{_RINGS}>"))
    return F.when(J.string_field(parsed, "$.type").isin("Polygon", "MultiPolygon"), found)


def edges(ring: Column) -> Column:
    """The sloping edges of a ring, each with its lower and upper latitude, start and extent."""
    def edge(corner: Column, i: Column) -> Column:
        # the last corner leads back to the first
        following = F.get(ring, (i + 1) % F.size(ring))
        x, y, to_x, to_y = _at(corner, 0), _at(corner, 1), _at(following, 0), _at(following, 1)
        return F.struct(F.when(y < to_y, y).otherwise(to_y).alias("low"), F.when(y < to_y, to_y).otherwise(y).alias("high"),
                        x.alias("x"), y.alias("y"), (to_x - x).alias("dx"), (to_y - y).alias("dy"))

    return F.filter(F.transform(ring, edge), lambda e: (e["dy"] != 0) & e["dx"].isNotNull())


def in_ring(ring: Column, lon: Column, lat: Column) -> Column:
    """Whether a ray from the point to the east crosses the ring's :func:`edges` an odd number of times."""
    def crossed(e: Column) -> Column:
        return (lat < e["high"]) & (lat >= e["low"]) & (lon < e["x"] + (lat - e["y"]) * e["dx"] / e["dy"])

    return F.size(F.filter(ring, crossed)) % 2 == 1


def in_polygon(rings: Column, lon: Column, lat: Column) -> Column:
    """Whether the point lies inside the first ring and no further one; rings are lists of :func:`edges`."""
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    several = F.size(rings) > 1
    return in_ring(_at(rings, 0), lon, lat) & ~(several & F.exists(holes, lambda ring: in_ring(ring, lon, lat)))


def points_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Pairs of rows where the point (``lon``, ``lat``) lies inside the GeoJSON ``geometry``.

    Result: the columns of both without these three; a pair occurs once for each polygon.
    A polygon is listed in the grid cells that its bounds touch, on the grid whose cells are
    at least half as wide as itself, so in nine at most.  Points look up one cell on every grid in use.
    """
    shapes = areas.withColumn("_rings", F.explode(polygons(F.col("geometry")))).drop("geometry")
    shapes = shapes.filter(F.size(_at(F.col("_rings"), 0)) > 0)
    for name, i in (("x", 0), ("y", 1)):
        values = F.transform(_at(F.col("_rings"), 0), lambda corner: _at(corner, i))
        shapes = shapes.withColumn(f"_{name}0", F.array_min(values)).withColumn(f"_{name}1", F.array_max(values))
    width = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"), F.lit(2.0 ** -9))
    shapes = shapes.withColumn("_grid", (F.ceil(F.log2(width)) - 1).cast("int"))

    def cell(value: Column, grid: Column) -> Column:
        return F.floor(value / F.pow(F.lit(2.0), grid))

    def cells(name: str) -> Column:
        low, high = F.col(f"_{name}0"), F.col(f"_{name}1")
        return F.explode(F.sequence(cell(low, F.col("_grid")), cell(high, F.col("_grid"))))

    shapes = shapes.withColumn("_rings", F.transform("_rings", edges))
    listed = shapes.filter(F.col("_x0").isNotNull() & F.col("_y0").isNotNull()).withColumn("_cx", cells("x")).withColumn("_cy", cells("y"))
    # coordinates are degrees, so there are twenty grids at most
    grids = shapes.agg(F.coalesce(F.collect_set("_grid"), F.array().cast("array<int>"))).scalar()
    placed = points.withColumn("_grid", F.explode(grids))
    placed = placed.withColumn("_cx", cell(F.col("lon"), F.col("_grid"))).withColumn("_cy", cell(F.col("lat"), F.col("_grid")))
    # few bytes of points can meet many areas, so their number of tasks must not follow from their size
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, "lon", "lat", "_grid")
    lon, lat = F.col("lon"), F.col("lat")
    near = placed.join(listed, ["_grid", "_cx", "_cy"]).filter(
        lon.between(F.col("_x0"), F.col("_x1")) & lat.between(F.col("_y0"), F.col("_y1")))
    own = [c for c in [*points.columns, *areas.columns] if c not in ("lon", "lat", "geometry")]
    return near.filter(in_polygon(F.col("_rings"), lon, lat)).select(own)
