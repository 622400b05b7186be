"""Map clusters that only grow while zooming out: each is a union of clusters one zoom closer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.maps import CELL_PX, drawable, pixel_xy
from rosterflow.session import materialize

#: Coordinates are whole numbers, 2**32 of them around the world, so sums don't depend on their order.
UNITS_PER_PIXEL = 1 << 24


def _merge(nodes: DataFrame, *keys: str) -> DataFrame:
    return nodes.groupBy(*keys).agg(F.min("cluster_id").alias("cluster_id"), *[F.sum(c).alias(c) for c in ("n", "x", "y", "lat", "lon")])


def nested_clusters(points: DataFrame, zooms: Sequence[int] = range(8, 17), radius: int = CELL_PX) -> DataFrame:
    """Clusters of points (``id``, ``latitude``, ``longitude``) at each zoom, and the one that each joins a zoom further out.

    From the closest zoom outwards, clusters within one quarter-``radius`` cell
    merge. Then each cluster joins the largest one within ``radius`` pixels,
    if that has no larger one near itself; equal sizes go by id. Only nearby
    cells are compared, and they hold at most 16 clusters a square of
    ``radius``, however many points stand in one place. Returns ``zoom``,
    ``cluster_id`` (the id of one of its points), ``parent_id`` (NULL at the
    last zoom), ``point_count``, ``mean_latitude`` and ``mean_longitude``.
    """
    x, y = pixel_xy(F.col("latitude"), F.col("longitude"), F.lit(0))
    nodes = drawable(points).select(
        F.col("id").alias("cluster_id"), F.lit(1).cast("long").alias("n"), F.floor(x * UNITS_PER_PIXEL).cast("long").alias("x"),
        F.floor(y * UNITS_PER_PIXEL).cast("long").alias("y"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    found, closer = None, None
    for zoom in sorted(zooms, reverse=True):
        size = radius * UNITS_PER_PIXEL / 2.0 ** zoom
        cell = [F.floor(F.col(c) / F.col("n") / (size / 4)).alias(f"cell_{c}") for c in "xy"]
        placed = nodes.select("*", *cell)
        merged = _merge(placed, "cell_x", "cell_y").select(
            "cell_x", "cell_y", F.struct("n", "cluster_id").alias("own"), (F.col("x") / F.col("n")).alias("x"), (F.col("y") / F.col("n")).alias("y"))
        square = merged.select("own", "x", "y", F.floor(F.col("x") / size).alias("sx"), F.floor(F.col("y") / size).alias("sy"))
        around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        near = square.select(F.col("own").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), "sx", "sy",
                             F.explode(around).alias("step")).select("other", "ox", "oy", (F.col("sx") + F.col("step.i")).alias("sx"),
                                                                    (F.col("sy") + F.col("step.j")).alias("sy"))
        close = F.pow(F.col("x") - F.col("ox"), 2) + F.pow(F.col("y") - F.col("oy"), 2) <= size * size
        larger = square.join(near, ["sx", "sy"]).where(close & (F.col("other") > F.col("own"))).select("own", "other")
        yields = larger.select(F.col("own").alias("other")).distinct()
        joins = larger.join(yields, "other", "left_anti").groupBy("own").agg(F.max("other").alias("other"))
        roots = merged.join(joins, "own", "left").select("cell_x", "cell_y", F.coalesce("other.cluster_id", "own.cluster_id").alias("root"))
        members = materialize(placed.join(roots, ["cell_x", "cell_y"]))
        if closer is not None:
            found = _rows(members, closer, F.col("root"), found)
        nodes = _merge(members.drop("cluster_id").withColumnRenamed("root", "cluster_id").withColumn("key", F.col("cluster_id")), "key").drop("key")
        closer = zoom
    return _rows(nodes, closer, F.lit(None).cast(nodes.schema["cluster_id"].dataType), found)


def _rows(nodes, zoom, parent, others):
    rows = nodes.select(F.lit(int(zoom)).alias("zoom"), "cluster_id", parent.alias("parent_id"), F.col("n").alias("point_count"),
                        (F.col("lat") / F.col("n")).alias("mean_latitude"), (F.col("lon") / F.col("n")).alias("mean_longitude"))
    return rows if others is None else others.unionByName(rows)
