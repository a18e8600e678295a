"""Joining places that are near each other in distance and time, without comparing all pairs.

The globe is cut into bands of latitude and each band into cells, none narrower than the
search distance; time is cut into slots as long as the search period.  An event looks into
the cells that its circle can touch, in its own slot and the one before, and only what it finds there is
measured.  Cells close round the 180th meridian, and circles around a pole take all cells of the
bands near it.  Since time is part of the key, a busy place is spread over as many tasks as it has slots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere."""
    half = (F.sin(F.radians(lat_b - lat_a) / 2) ** 2
            + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class Grid:
    """Cells for searches up to ``km``."""

    def __init__(self, km: float):
        #: The search distance as degrees of latitude, with a margin for rounding.
        self.reach = math.degrees(km / EARTH_KM) * (1 + 1e-9) + 1e-9
        self.bands = max(1, math.floor(180 / self.reach))
        self.height = 180 / self.bands

    def band(self, lat: Column) -> Column:
        return F.least(F.floor((lat + 90) / self.height), F.lit(self.bands - 1)).cast("int")

    def cells(self, band: Column) -> Column:
        """How many cells a band has: as many as fit at its edge nearer to a pole."""
        edge = F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90))
        return F.greatest(F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / self.reach), F.lit(1)).cast("int")

    def cell(self, band: Column, lon: Column) -> Column:
        """The cell of a longitude, counted on beyond the last one where it exceeds 180 degrees."""
        return F.floor((lon + 180) / 360 * self.cells(band)).cast("int")

    def reached(self, lat: Column, lon: Column) -> Column:
        """(band, cell) of all cells that a circle around a place can touch."""
        # Half the circle's width in degrees of longitude; a circle that holds a pole has all of them.
        width = F.when(F.abs(lat) + self.reach >= 90, F.lit(180.0)).otherwise(
            F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(self.reach))) / F.cos(F.radians(lat)), F.lit(1.0)))) + 1e-9)
        bands = F.sequence(F.greatest(self.band(lat) - 1, F.lit(0)), F.least(self.band(lat) + 1, F.lit(self.bands - 1)))

        def of_band(band: Column) -> Column:
            n = self.cells(band)
            first, last = self.cell(band, lon - width), self.cell(band, lon + width)
            cells = F.transform(F.sequence(first, F.least(last, first + n - 1)), lambda c: F.pmod(c, n))
            return F.transform(cells, lambda c: F.struct(band.alias("band"), c.alias("cell")))

        return F.flatten(F.transform(bands, of_band))


def nearby_sums(events: DataFrame, lat: str, lon: str, moment: str, km: float, period: int, sums: list[str]) -> DataFrame:
    """For every distinct (lat, lon, moment) of ``events``, the sums over all events near it.

    Near are those at most ``km`` away, from ``period`` before up to the same moment, the events of the place
    and moment itself included.  Coordinates lie in -90 to 90 and -180 to 180 and, like ``moment``, a whole number in the unit of ``period``, aren't null.
    Events that share place and moment are summed before anything is compared.
    """
    grid = Grid(km)
    here = [F.col(c).alias(f"_{k}") for k, c in (("lat", lat), ("lon", lon), ("at", moment))]
    spots = events.select(*here, *sums).groupBy("_lat", "_lon", "_at").agg(*(F.sum(c).alias(c) for c in sums))
    slot = F.floor(F.col("_at") / period)
    band = grid.band(F.col("_lat"))
    placed = spots.select(
        slot.alias("slot"), band.alias("band"), F.pmod(grid.cell(band, F.col("_lon")), grid.cells(band)).alias("cell"),
        *(F.col(f"_{k}").alias(f"_{k}2") for k in ("lat", "lon", "at")), *sums)
    seeking = (spots.select("_lat", "_lon", "_at", F.explode(grid.reached(F.col("_lat"), F.col("_lon"))).alias("c"))
               .select("_lat", "_lon", "_at", "c.band", "c.cell", F.explode(F.array(slot, slot - 1)).alias("slot")))
    near = ((F.col("_at2") <= F.col("_at")) & (F.col("_at2") >= F.col("_at") - period)
            & (distance_km(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2")) <= km))
    # Size estimates leave out that an event looks into many cells, and would have all of them broadcast.
    return (seeking.hint("merge").join(placed, ["slot", "band", "cell"]).where(near).groupBy("_lat", "_lon", "_at")
            .agg(*(F.sum(c).alias(c) for c in sums))
            .withColumnsRenamed({"_lat": lat, "_lon": lon, "_at": moment}))
