"""Geospatial column expressions for coordinates in degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    explode,
    floor,
    nanvl,
    pi,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 1000
CELL_COLUMNS = ["cell_x", "cell_y", "cell_z"]


def has_position(prefix: str = "") -> Column:
    """Check that `lat` and `lon` are within the valid coordinate ranges."""
    return col(f"{prefix}lat").between(-90, 90) & col(f"{prefix}lon").between(-180, 180)


def grid_cell_columns() -> list[Column]:
    """Return `lat_cell` and `lon_cell`, the row's indices in a grid of roughly 100 m cells."""
    return [
        floor(col(axis) * CELLS_PER_DEGREE).cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]


def with_spatial_cells(
    df: DataFrame, position: Column, size_km: float, reach_km: float = 0
) -> DataFrame:
    """Add `CELL_COLUMNS`, the indices of the 3D Cartesian grid cell containing `position`.

    A 3D grid avoids special cases at the antimeridian and the poles. If `reach_km` is set, each
    row is exploded into one row per cell that may contain a point within that distance.
    """
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    margin = 1.001 * reach_km / size_km
    for name, component in zip(CELL_COLUMNS, unit_vector):
        grid_coord = component * (EARTH_RADIUS_KM / size_km)
        nearby_cells = explode(
            sequence(floor(grid_coord - margin), floor(grid_coord + margin))
        )
        df = df.withColumn(name, nearby_cells if reach_km else floor(grid_coord))
    return df


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with `lat` and `lon` fields."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    # For antipodal points, rounding can push half_chord just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), pi() / 2)


def bearing_turns(centre: Column, point: Column) -> Column:
    """Return the angle from `centre` to a nearby point, in turns from east (-0.5 to 0.5)."""
    east_offset = (pmod(point["lon"] - centre["lon"] + 180, 360) - 180) * cos(
        radians(centre["lat"])
    )
    return atan2(point["lat"] - centre["lat"], east_offset) / (2 * pi())
