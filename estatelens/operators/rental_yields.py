"""What homes for sale would bring in rent, by the homes to let around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import ron_equivalent
from estatelens.operators.reports import ACTIVE

EARTH_KM = 6371.0
NEARBY_KM = 2.0
#: Edge of the cubes in which places meet, in search radii. Larger ones hold more places that are too far apart, smaller
#: ones make a search visit more cubes.
CUBE = 2


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places in the columns ``<a>lat``, ``<a>lon`` and ``<b>lat``, ``<b>lon``."""
    lat_a, lat_b = F.radians(f"{a}lat"), F.radians(f"{b}lat")
    half_lat, half_lon = (lat_a - lat_b) / 2, F.radians(F.col(f"{a}lon") - F.col(f"{b}lon")) / 2
    haversine = F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(haversine)))


def _cube(reach_km: float, edge_km: float) -> list[Column]:
    """Per axis in space, the numbers of the cubes that lie within ``reach_km`` of ``lat`` and ``lon``.

    Cubes have the same size everywhere, also near the poles and on both sides of the date line. A straight line is never longer
    than the way over ground, so places within reach always share a cube.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.sequence(*(F.floor((a * EARTH_KM + d) / edge_km).cast("int") for d in (-reach_km, reach_km))) for a in axes]


def _in_cubes(places: DataFrame, reach_km: float, edge_km: float) -> DataFrame:
    for name, numbers in zip("xyz", _cube(reach_km, edge_km)):
        places = places.withColumn(name, F.explode(numbers))
    return places


def estimate_rental_yields(listings: DataFrame, within_km: float = NEARBY_KM) -> DataFrame:
    """Per priced active home for sale: its yearly rent as a percentage of its price, by comparable homes to let.

    Comparable are homes to let of the same type within ``within_km``, or else in the same city; ``basis`` says which.
    The rent per square metre is their median. Homes at one spot share one search, and equal rents at one spot are
    one row with a count, so blocks of flats and homes placed at the centre of their town make no pairs of listings.
    Without a type, or without any comparable, a home has no estimate but stays in the result.
    """
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    homes = listings.where((F.col("status") == ACTIVE) & (F.col("square_meters") > 0)).select(
        "id",
        "deal_type",
        "property_type",
        "square_meters",
        ron_equivalent().alias("price"),
        F.nullif(F.lower(F.trim("city")), F.lit("")).alias("town"),
        F.when(placed, F.col("latitude")).alias("lat"),
        F.when(placed, F.col("longitude")).alias("lon"),
    )
    homes = homes.where("price > 0")
    sales = homes.where("deal_type = 'buy'").drop("deal_type")
    lets = homes.where("deal_type = 'rent'").withColumn("rent", F.col("price") / F.col("square_meters"))

    spot = ["property_type", "lat", "lon"]
    edge_km = CUBE * within_km
    rents = lets.dropna(subset=spot).groupBy(*spot, "rent").agg(F.count("*").alias("n"))
    around = _in_cubes(sales.dropna(subset=spot).select(*spot).distinct(), within_km * 1.001, edge_km)
    there = _in_cubes(rents, 0.0, edge_km).withColumnsRenamed({"lat": "let_lat", "lon": "let_lon"})
    close = around.join(there, ["property_type", "x", "y", "z"]).where(_distance_km("", "let_") <= within_km)
    nearby = close.groupBy(*spot).agg(F.sum("n").alias("near_n"), F.percentile("rent", F.lit(0.5), F.col("n")).alias("near_rent"))
    in_town = lets.groupBy("property_type", "town").agg(F.count("*").alias("town_n"), F.percentile("rent", F.lit(0.5)).alias("town_rent"))

    found = sales.join(nearby, spot, "left").join(in_town, ["property_type", "town"], "left")
    rent = F.coalesce("near_rent", "town_rent")
    return found.select(
        "id",
        "price",
        F.when(F.col("near_n") > 0, "nearby").when(F.col("town_n") > 0, "city").alias("basis"),
        F.coalesce("near_n", "town_n", F.lit(0)).alias("comparables"),
        rent.alias("rent_per_m2"),
        (100 * 12 * rent * F.col("square_meters") / F.col("price")).alias("yield_pct"),
    )
