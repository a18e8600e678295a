"""Linking crashes: by shared vehicles, and by place.

* ``vin_crash_components`` groups crashes that share a vehicle directly or
  through other crashes (``kerbside.operators.components``).
* ``crash_location_clusters`` finds hotspots and corridors: connected areas
  in which crashes are much denser than elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.labels import normalized_vin
from kerbside.operators.components import min_label_components
from kerbside.operators.nearby import Grid, distance_km
from kerbside.operators.reports import current_reports
from kerbside.operators.skew import DEFAULT_HOT_ROWS, split_hot_join
from kerbside.session import computed_once
from kerbside.sources.extract import Extract


def vin_crash_components(units: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per crash with a valid VIN: its component's smallest crash id and size.

    One component may hold a third of all crashes; those of more than ``hot_rows``
    get their size in place, without meeting in one task.
    """
    edges = units.select("CRASH_ID", normalized_vin("VIN").alias("vin")).where(
        F.col("vin").isNotNull())
    labels = min_label_components(edges, "CRASH_ID", "vin")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return split_hot_join(labels, sizes, "component", "inner", hot_rows).select(
        "CRASH_ID", F.col("component").alias("component_id"), "component_size")


def _cell_centre(grid: Grid) -> tuple[Column, Column]:
    return ((F.col("band") + 0.5) * grid.height - 90,
            (F.col("cell") + 0.5) * 360 / grid.cells(F.col("band")) - 180)


def crash_location_clusters(reports: DataFrame, km: float = 10.0, spread: float = 3.0,
                            hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Hotspots and corridors: areas where crashes lie closer than elsewhere, largest first.

    Current crash locations are counted in map cells about ``km`` wide, and
    everything after works on those counts.  A cell is dense when it and the cells around it
    hold more crashes than the average of all cells with crashes, by over
    ``spread`` standard deviations of a chance scatter.  Dense cells that touch
    form one cluster of any shape, so a busy road comes out whole.  Crashes
    elsewhere belong to none, and an even scatter has no clusters.

    Missing locations (NULL, exactly 0,0 or off the map) are left out.  Each row gives
    the cluster's centre of gravity, crash and fatal-crash counts, the fatal share, its
    number of cells and the distance from the centre to its farthest cell.
    """
    grid = Grid(km)
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    located = current_reports(reports, ["LATITUDE", "LONGITUDE", "TOT_DEATH_CNT"]).where(
        lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0.0) & (lon == 0.0)))
    band = grid.band(lat)
    # Places as points of a unit sphere: their means hold across the 180th meridian too.
    counted = (located.groupBy(band.alias("band"), F.pmod(grid.cell(band, lon), grid.cells(band)).alias("cell"))
               .agg(F.count(F.lit(1)).alias("crashes"),
                    F.count_if(F.col("TOT_DEATH_CNT") > 0).alias("fatal_crashes"),
                    F.sum(F.cos(F.radians(lat)) * F.cos(F.radians(lon))).alias("x"),
                    F.sum(F.cos(F.radians(lat)) * F.sin(F.radians(lon))).alias("y"),
                    F.sum(F.sin(F.radians(lat))).alias("z")))
    name = F.col("band").cast("long") * (1 << 32) + F.col("cell")
    cells = computed_once(counted.withColumn("id", name))

    def around(some: DataFrame) -> DataFrame:
        """(id, near): each cell with itself and the cells around it."""
        return (some.select("id", F.explode(grid.reached(*_cell_centre(grid))).alias("c"))
                .select("id", "c.band", "c.cell").select("id", name.alias("near")).hint("merge"))

    sums = (around(cells).join(cells.select(F.col("id").alias("near"), "crashes"), "near")
            .groupBy("id").agg(F.sum("crashes").alias("crashes")))
    sums = computed_once(sums)
    usual = sums.agg(F.avg("crashes")).head()[0] or 0.0
    dense = computed_once(cells.join(sums.where(F.col("crashes") > usual + spread * usual ** 0.5), "id", "left_semi"))
    touching = around(dense).join(dense.select(F.col("id").alias("near")), "near")
    members = dense.join(min_label_components(touching, "id", "near", hot_rows=hot_rows), "id")
    clusters = members.groupBy("component").agg(
        *(F.sum(c).alias(c) for c in ("crashes", "fatal_crashes", "x", "y", "z")), F.count(F.lit(1)).alias("cells"))
    clusters = clusters.select(
        "component", "crashes", "fatal_crashes", "cells",
        F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("center_lat"), F.degrees(F.atan2("y", "x")).alias("center_lon"))
    away = distance_km(*_cell_centre(grid), F.col("center_lat"), F.col("center_lon"))
    reach = (members.select("component", "band", "cell").join(clusters, "component")
             .groupBy("component").agg(F.max(away).alias("reach_km")))
    return (clusters.join(reach, "component")
            .select(F.col("component").alias("cluster_id"), "center_lat", "center_lon", "crashes", "fatal_crashes",
                    (F.col("fatal_crashes") / F.col("crashes")).alias("fatal_share"), "cells", "reach_km")
            .orderBy(F.col("crashes").desc(), "cluster_id"))


def vin_crash_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash groups linked by shared vehicles."""
    return vin_crash_components(Extract(spark, data_dir).crash_units)


def crash_location_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots and corridors among crash locations."""
    return crash_location_clusters(Extract(spark, data_dir).reports)
