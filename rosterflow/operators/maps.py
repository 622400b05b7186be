"""Household map: visit recency, map points, grid clusters, extent, geocoding."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.identity import blank
from rosterflow.operators.match import is_friend

# Web Mercator latitude limit, tile size in pixels and cluster cell size.
MAX_LATITUDE = 85.0511287798
TILE_SIZE = 256
CELL_PX = 40


def visit_recency(households: DataFrame, visits: DataFrame, as_of: date) -> DataFrame:
    """Latest visit per household, whole days since ``as_of``, and a band.

    Bands: 'none' without visits, 'le_30' up to 30 days (future visits
    too), 'le_90' up to 90, 'gt_90' beyond.
    """
    last = visits.where(F.col("household_id").isNotNull()).groupBy(
        F.col("household_id").alias("_hid")).agg(F.max("visit_date").alias("last_visit_date"))
    h = households.select(F.col("id").alias("household_id")).join(
        last, F.col("household_id") == F.col("_hid"), "left")
    days = F.datediff(F.lit(as_of), F.col("last_visit_date"))
    band = (F.when(F.col("last_visit_date").isNull(), F.lit("none"))
            .when(days <= 30, F.lit("le_30")).when(days <= 90, F.lit("le_90")).otherwise(F.lit("gt_90")))
    return h.select("household_id", "last_visit_date", days.cast("int").alias("days_since"), band.alias("band"))


def map_points(households: DataFrame, visits: DataFrame, members: DataFrame, as_of: date,
               statuses: Sequence[str] | None = None, with_band: bool = False) -> DataFrame:
    """Located households with their last visit, then located Friends.

    A household status that is NULL or empty reads 'Unknown'; Friends read
    'Friend'. An empty ``statuses`` keeps all points.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    rec = visit_recency(households, visits, as_of)
    hh = households.where(located).join(rec, households.id == rec.household_id, "left").select(
        F.col("id").alias("point_id"), F.lit("household").alias("kind"),
        F.col("household_name").alias("name"),
        F.when(blank(F.col("activity_status")), F.lit("Unknown")).otherwise(F.col("activity_status")).alias("status"),
        "latitude", "longitude", "last_visit_date", F.col("band"))
    fr = members.where(is_friend() & located).select(
        F.concat(F.lit("friend-"), F.col("id")).alias("point_id"), F.lit("friend").alias("kind"),
        F.col("full_name").alias("name"), F.lit("Friend").alias("status"), "latitude", "longitude",
        F.lit(None).cast("date").alias("last_visit_date"), F.lit(None).cast("string").alias("band"))
    points = hh.unionByName(fr)
    if statuses:
        points = points.where(F.col("status").isin(*statuses))
    return points if with_band else points.drop("band")


def pixel_xy(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Web Mercator pixel coordinates at ``zoom`` (256-pixel tiles)."""
    scale = F.lit(TILE_SIZE) * F.pow(F.lit(2.0), zoom)
    x = (lon + 180.0) / 360.0 * scale
    s = F.sin(F.radians(F.least(F.greatest(lat, F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))))
    y = (F.lit(0.5) - F.log((1 + s) / (1 - s)) / (4 * math.pi)) * scale
    return x, y


def with_cells(points: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """One row per (point, zoom) with its 40-pixel grid cell."""
    p = points.withColumn("zoom", F.explode(F.array(*[F.lit(int(z)) for z in zooms])))
    x, y = pixel_xy(F.col("latitude"), F.col("longitude"), F.col("zoom"))
    return p.withColumn("cell_x", F.floor(x / CELL_PX).cast("long")).withColumn(
        "cell_y", F.floor(y / CELL_PX).cast("long"))


def drawable(points: DataFrame) -> DataFrame:
    """Points with both coordinates non-zero; zero marks a failed geocode."""
    return points.where((F.col("latitude") != 0) & (F.col("longitude") != 0))


def cluster_points(points: DataFrame, zooms: Sequence[int] = range(8, 17)) -> DataFrame:
    """Per zoom, grid cells holding points with counts, centres and bounds."""
    cells = with_cells(drawable(points), zooms)
    return cells.groupBy(F.col("zoom").cast("int").alias("zoom"), "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.avg("latitude").alias("mean_latitude"), F.avg("longitude").alias("mean_longitude"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"))


def map_extent(points: DataFrame) -> DataFrame:
    drawn = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    return points.agg(
        F.count(F.lit(1)).alias("point_count"), F.count_if(drawn).alias("drawn_count"),
        F.min(F.when(drawn, F.col("latitude"))).alias("min_latitude"),
        F.max(F.when(drawn, F.col("latitude"))).alias("max_latitude"),
        F.min(F.when(drawn, F.col("longitude"))).alias("min_longitude"),
        F.max(F.when(drawn, F.col("longitude"))).alias("max_longitude"))


def household_map(points_with_band: DataFrame, zoom: int = 12) -> DataFrame:
    """Cells at one zoom with point, Friend and recency-band counts."""
    cells = with_cells(drawable(points_with_band), [zoom])
    band = F.col("band")
    return cells.groupBy(F.col("zoom").cast("int").alias("zoom"), "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.count_if(F.col("kind") == "friend").alias("friends"),
        *[F.count_if((F.col("kind") == "household") & (band == b)).alias(f"band_{b}")
          for b in ("none", "le_30", "le_90", "gt_90")])


def address_key(*cols: str) -> list[Column]:
    """Normalised address parts: lower case, trimmed, inner runs of white
    space made one space, NULL as empty."""
    return [F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(F.col(c), F.lit(""))), r"^\s+|\s+$", ""),
                             r"\s+", " ") for c in cols]


def geocode(df: DataFrame, gazetteer: DataFrame,
            parts: Sequence[str] = ("address", "city", "state", "zip")) -> DataFrame:
    """Add latitude and longitude from a supplied address table.

    The gazetteer's first row per normalised address (smallest ``key_id``)
    supplies the point; rows without a match get NULL coordinates.
    """
    keys = [f"_k{i}" for i in range(len(parts))]
    g = gazetteer.select(*[k.alias(n) for k, n in zip(address_key(*parts), keys)], "key_id",
                         "latitude", "longitude")
    g = g.groupBy(*keys).agg(F.min(F.struct("key_id", "latitude", "longitude")).alias("_g")).select(
        *keys, F.col("_g.latitude").alias("latitude"), F.col("_g.longitude").alias("longitude"))
    d = df.select("*", *[k.alias(n) for k, n in zip(address_key(*parts), keys)])
    return d.join(g, keys, "left").drop(*keys)
