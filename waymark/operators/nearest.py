"""Nearest neighbours on the globe.

Points lie in cubes of a grid through the unit sphere, so that neither the poles nor the date line are
special.  A search looks into its own cube and the 26 around it: whatever is nearer than one cube's side
is among them.  Searches that find nothing so near go on with a coarser grid, until one cube spans the
globe; there is no limit to the distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import great_circle
from waymark.operators.joins import bounded
from waymark.session import work_path

EARTH_M = 6_371_000.0
FIRST_SIDE_M = 250.0
COARSER = 4


def _cube(side: float, steps: Sequence[Column]) -> Column:
    """Cube of the point in lat and lon, moved by ``steps`` cubes along each axis."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*[(F.floor(x / side) + step).alias(name) for x, step, name in zip(axes, steps, "xyz", strict=True)])


def nearest(searches: DataFrame, key: str, targets: DataFrame, tie: Sequence[str]) -> DataFrame:
    """For each ``key`` of ``searches`` (with lat, lon) the nearest of ``targets`` (with lat, lon and the columns
    ``tie``): key, ``distance_m`` and ``tie``.

    Equally near targets are told apart by the smallest ``tie``.  Rows without a position take no part; a search
    has no row when there are no targets."""
    spark = searches.sparkSession
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    path = work_path(spark, "targets")
    # of targets at one position only the first can be an answer
    (targets.where(placed).groupBy("lat", "lon").agg(F.min(F.struct(*tie)).alias("answer")).write.parquet(path))
    targets = spark.read.parquet(path)
    open_searches, few = bounded(searches.where(placed).select(key, F.col("lat").cast("double"), F.col("lon").cast("double")), 20_000)
    found, side = None, FIRST_SIDE_M / EARTH_M
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        cells = open_searches
        for axis in "xyz":
            cells = cells.withColumn(f"step_{axis}", F.explode(around))
        cells = cells.select(key, F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
                             _cube(side, [F.col(f"step_{axis}") for axis in "xyz"]).alias("cube"))
        met = targets.withColumn("cube", _cube(side, [F.lit(0)] * 3)).join(F.broadcast(cells) if few else cells, "cube")
        distance = great_circle(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon"), EARTH_M)
        best = met.groupBy(key).agg(F.min(F.struct(distance.alias("distance_m"), "answer")).alias("best"))
        everywhere = side > 2
        best, _ = bounded(best if everywhere else best.where(F.col("best.distance_m") <= side * EARTH_M))
        found = best if found is None else found.unionByName(best)
        if everywhere:
            break
        open_searches, few = bounded(open_searches.join(best, key, "left_anti"), 20_000)
        if open_searches.limit(1).count() == 0:
            break
        side *= COARSER
    return found.select(key, "best.distance_m", "best.answer.*")
