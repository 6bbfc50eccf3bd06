"""A map of PM2.5 between the sensors, on a grid of whole latitude and longitude cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.config import PM_TOPIC
from airpair.functions.expressions import hour_start
from airpair.operators.sensors import normalized_id

EARTH_KM = 6371.0
LEAST_KM = 0.1


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def sensor_places(sensors: DataFrame) -> DataFrame:
    """Per normalized sensor id, the place of its latest registration (ties: least latitude, then longitude)."""
    rank = F.struct(F.unix_micros("installed_at"), -F.col("latitude"), -F.col("longitude"))
    placed = sensors.withColumn("_id", normalized_id()).where(F.col("_id") != "")
    return placed.groupBy("_id").agg(F.max_by(F.struct("latitude", "longitude"), rank).alias("p")).select("_id", "p.*")


def cells_around(places: DataFrame, radius_km: float, cell_degrees: float) -> DataFrame:
    """For every place, the cells whose centre lies within ``radius_km``, with the distance ``km``.

    Each place lists the cells of the box that its radius spans, so no place
    meets cells elsewhere.  Cells wrap at 180 degrees of longitude; near a pole
    the box holds every longitude.
    """
    angle = radius_km / EARTH_KM
    across, down = round(360 / cell_degrees), round(180 / cell_degrees)
    lat, cell = F.col("latitude"), lambda degrees: F.floor(degrees / cell_degrees)
    reach = F.lit(math.degrees(angle) + cell_degrees)
    rows = F.sequence(F.greatest(cell(lat - reach), F.lit(-down // 2)), F.least(cell(lat + reach), F.lit(down // 2 - 1)))
    narrow = F.abs(F.radians(lat)) + angle < math.pi / 2 - 1e-9
    width = F.when(narrow, F.degrees(F.asin(F.least(F.lit(math.sin(min(angle, math.pi / 2))) / F.cos(F.radians(lat)), F.lit(1.0)))))
    width = F.coalesce(width, F.lit(180.0)) + cell_degrees
    first = cell(F.col("longitude") - width)
    columns = F.sequence(first, F.least(cell(F.col("longitude") + width), first + across - 1))
    found = places.withColumn("lat_cell", F.explode(rows)).withColumn("lon_cell", F.explode(columns)).withColumn(
        "lon_cell", F.pmod(F.col("lon_cell") + across // 2, F.lit(across)) - across // 2)
    centre = lambda c: (F.col(c) + 0.5) * cell_degrees
    return found.withColumn("km", distance_km(lat, F.col("longitude"), centre("lat_cell"), centre("lon_cell"))).where(F.col("km") <= radius_km)


def pollution_map(readings: DataFrame, sensors: DataFrame, radius_km: float = 10.0, cell_degrees: float = 0.05) -> DataFrame:
    """PM2.5 per hour and cell, from the sensors within ``radius_km`` weighted by the inverse square of their distance.

    A sensor counts with its mean of the hour.  Null, blank and unregistered
    ids are left out.
    """
    pm = readings.where(F.col("topic") == PM_TOPIC).select(normalized_id().alias("_id"), hour_start(F.col("event_time")).alias("hour_start"), "measure_1")
    means = pm.where(F.col("_id") != "").groupBy("_id", "hour_start").agg(F.avg("measure_1").alias("mean"))
    near = means.join(cells_around(sensor_places(sensors), radius_km, cell_degrees), "_id")
    weight = 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), F.lit(2))
    estimate = F.sum(weight * F.col("mean")) / F.sum(weight)
    return near.groupBy("hour_start", "lat_cell", "lon_cell").agg(
        F.least(F.greatest(estimate, F.min("mean")), F.max("mean")).alias("pm2_5"), F.count(F.lit(1)).alias("sensors"))
