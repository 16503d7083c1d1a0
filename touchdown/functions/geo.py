"""Geographic column expressions: the lookup grid and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(coordinate: Column | str, cells_per_degree: int = 10) -> Column:
    """Grid cell of a coordinate: rounded to 15 significant digits, scaled, truncated toward zero.

    The rounding to 15 significant digits is what a database does when it
    casts a double to numeric, so 52.29999999999999 lands in cell 523 like
    52.3 does. The scaling happens in decimal arithmetic and the cast to INT
    truncates toward zero, so -33.99 is cell -339 and the zero cell spans
    (-0.1, 0.1). A NULL coordinate gives a NULL cell.
    """
    x = _col(coordinate)
    rounded = F.format_string("%.14e", x).cast("decimal(38,18)")
    return F.when(x.isNotNull(), (rounded * F.lit(cells_per_degree)).cast("int"))


def degree_floor(coordinate: Column | str) -> Column:
    """Whole degree below a coordinate (-0.5 gives -1)."""
    return F.floor(_col(coordinate)).cast("int")


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
