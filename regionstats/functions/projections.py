"""Map projections as Column expressions over longitude and latitude in degrees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greatest latitude Web Mercator shows, in degrees.
MERCATOR_MAX_LAT = 85.0511

# Polynomial coefficients of the Equal Earth projection
# (Savric, Patterson and Jenny, 2019).
EE_A1 = 1.340264
EE_A2 = -0.081106
EE_A3 = 0.000893
EE_A4 = 0.003796
EE_M = math.sqrt(3.0) / 2.0


@dataclass(frozen=True)
class Mercator:
    """Mercator centred on ``(center_lon, center_lat)`` in a ``width x height`` view."""

    center_lon: float = 109.5
    center_lat: float = 4.0
    scale: float = 2200.0
    width: float = 780.0
    height: float = 600.0

    @staticmethod
    def _m(lat_rad: Column) -> Column:
        return F.ln(F.tan(F.lit(math.pi / 4) + lat_rad / 2))

    def xy(self, lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat = F.col(lat) if isinstance(lat, str) else lat
        ok = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) <= F.lit(MERCATOR_MAX_LAT))
        m0 = math.log(math.tan(math.pi / 4 + math.radians(self.center_lat) / 2))
        x = F.lit(self.width / 2) + F.lit(self.scale) * (
            F.radians(lon) - F.lit(math.radians(self.center_lon)))
        y = F.lit(self.height / 2) - F.lit(self.scale) * (
            self._m(F.radians(lat)) - F.lit(m0))
        return F.when(ok, x), F.when(ok, y)


STATE_MAP_PROJECTION = Mercator()


def equal_earth_uv(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Equal Earth on the unit sphere, before fitting to a view."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    t = F.asin(F.lit(EE_M) * F.sin(F.radians(lat)))
    t2 = t * t
    t6 = t2 * t2 * t2
    t8 = t6 * t2
    u = F.radians(lon) * F.cos(t) / (F.lit(EE_M) * (
        F.lit(EE_A1) + F.lit(3 * EE_A2) * t2 + F.lit(7 * EE_A3) * t6 + F.lit(9 * EE_A4) * t8))
    v = t * (F.lit(EE_A1) + F.lit(EE_A2) * t2 + F.lit(EE_A3) * t6 + F.lit(EE_A4) * t8)
    return u, v


def fit_to_view(u: Column, v: Column, umin: Column, umax: Column, vmin: Column,
                vmax: Column, width: float, height: float) -> tuple[Column, Column]:
    """Scale and centre projected coordinates so the bounds fill the view."""
    k = F.least(F.try_divide(F.lit(float(width)), umax - umin),
                F.try_divide(F.lit(float(height)), vmax - vmin))
    x = F.lit(width / 2) + k * (u - (umin + umax) / 2)
    y = F.lit(height / 2) - k * (v - (vmin + vmax) / 2)
    return x, y
