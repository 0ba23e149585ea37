"""Geospatial points and bounding boxes, in decimal degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class BoundingBox(NamedTuple):
    """The longitude and latitude bounds of a map viewport."""

    west: float
    east: float
    south: float
    north: float


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build a ``(longitude, latitude)`` struct; null if either coordinate is null."""
    point = F.struct(longitude.alias("longitude"), latitude.alias("latitude"))
    return F.when(longitude.isNotNull() & latitude.isNotNull(), point)


def in_bounding_box(longitude: Column, latitude: Column, bbox: BoundingBox) -> Column:
    """Check whether the coordinates are within the bounding box, bounds inclusive."""
    return longitude.between(bbox.west, bbox.east) & latitude.between(
        bbox.south, bbox.north
    )
