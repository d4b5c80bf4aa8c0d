"""Web Mercator pixel coordinates, with the origin at the top-left corner of the world map."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_PIXELS = 256
MAX_ZOOM = 19
# The latitude cutoff that makes the projected map square.
MAX_LATITUDE = 85.0511287798


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def pixel_x(lng: Column, zoom: int) -> Column:
    """Project a longitude to an unrounded pixel x coordinate."""
    return _world_pixels(zoom) * (lng + 180) / 360


def pixel_y(lat: Column, zoom: int) -> Column:
    """Project a latitude to an unrounded pixel y coordinate, clamping polar latitudes to the map edge."""
    clamped_lat = F.greatest(F.least(lat, F.lit(MAX_LATITUDE)), F.lit(-MAX_LATITUDE))
    mercator_y = F.log(F.tan(math.pi / 4 + clamped_lat * math.pi / 360))
    return F.when(lat.isNotNull(), _world_pixels(zoom) * (1 - mercator_y / math.pi) / 2)


def _world_pixels(zoom: int) -> float:
    return float(TILE_PIXELS * 2**zoom)


@dataclass(frozen=True)
class Viewport:
    """A map viewport: its centre, zoom level and size in pixels. Defaults match the map's initial view."""

    lat: float = 20.0
    lng: float = 0.0
    zoom: int = 2
    width: int = 800
    height: int = 500

    def shows(self, x: Column, y: Column, padding: float) -> Column:
        """Check whether a pixel at this zoom level is within the padded viewport bounds (inclusive)."""
        dx = F.abs(x - pixel_x(F.lit(self.lng), self.zoom))
        dy = F.abs(y - pixel_y(F.lit(self.lat), self.zoom))
        return (dx <= self.width / 2 + padding) & (dy <= self.height / 2 + padding)

    def may_show(self, lat: Column, lng: Column, padding: float) -> Column:
        """Build a bounding-box filter for the padded viewport plus one pixel. Range predicates allow file skipping."""
        radians_per_pixel = 2 * math.pi / _world_pixels(self.zoom)
        dx, dy = (
            (size / 2 + padding + 1) * radians_per_pixel
            for size in (self.width, self.height)
        )
        centre_y = math.asinh(
            math.tan(math.radians(max(min(self.lat, MAX_LATITUDE), -MAX_LATITUDE)))
        )

        def to_latitude(mercator_y: float) -> float:
            # Points beyond the map edge are clamped to it, so extend the bound to the pole.
            reaches_edge = abs(mercator_y) >= math.pi
            return (
                math.copysign(90, mercator_y)
                if reaches_edge
                else math.degrees(math.atan(math.sinh(mercator_y)))
            )

        west = self.lng - math.degrees(dx)
        east = self.lng + math.degrees(dx)
        return lat.between(
            to_latitude(centre_y - dy), to_latitude(centre_y + dy)
        ) & lng.between(west, east)
