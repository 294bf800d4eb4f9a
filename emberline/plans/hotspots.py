"""Parts of the city where incidents cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def incident_hotspots(staging: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Incidents per square cell of the map and how far each cell and its
    neighbours stand out (Getis-Ord Gi*; high values are hot).

    Incidents without usable coordinates are left out, and only cells with
    incidents take part.  Each cell adds its count to the nine cells around it,
    so neighbours meet in an aggregate and no cell is compared with all others.
    ``z_score`` is null where it is undefined, as when all cells are alike."""
    lat, lon = F.col("latitude"), F.col("longitude")
    # written once: otherwise every test of a coordinate would read its text anew
    points = staging.groupBy("latitude", "longitude").agg(F.count("*").alias("n")).checkpoint()
    usable = points.where(((lat != 0) | (lon != 0)) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
    cells = usable.groupBy(F.floor(lon * cells_per_degree).cast("int").alias("cell_x"),
                           F.floor(lat * cells_per_degree).cast("int").alias("cell_y")).agg(F.sum("n").alias("incidents"))
    n, mean, deviation = cells.agg(F.count("*"), F.avg("incidents"), F.stddev_pop("incidents")).first()
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    own = F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("incidents"))
    around = cells.withColumn("step", F.explode(steps)).groupBy(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")).agg(
        F.max(own).alias("own"), F.count("*").alias("w"), F.sum("incidents").alias("s")).where("own IS NOT NULL")
    z_score = F.lit(None).cast("double")
    if n > 1 and deviation > 0:
        spread = F.lit(deviation) * F.sqrt((n * F.col("w") - F.col("w") * F.col("w")) / (n - 1))
        z_score = F.round(F.when(spread > 0, (F.col("s") - F.lit(mean) * F.col("w")) / spread), 6)
    return around.select("cell_x", "cell_y", F.col("own").alias("incidents"), z_score.alias("z_score"))
