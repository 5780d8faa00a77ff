"""Inverse map projections to WGS84 longitude and latitude, as SQL expressions.

Covers the coordinate systems radar displacement products are delivered in: geographic (EPSG 4326),
UTM north and south (32601-32660, 32701-32760) and the two polar stereographic grids (3413 north, 3031 south).
The expressions are plain SQL arithmetic and trigonometry, so Spark evaluates them inside whole-stage code
generation and the same text states the result in other SQL engines.

UTM uses the Krüger series for the inverse transverse Mercator; both families finish with the series from
conformal to geodetic latitude. Formulas follow Snyder (1987), *Map Projections: A Working Manual*, and
Karney (2011), *Transverse Mercator with an accuracy of a few nanometers*.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

_N = WGS84_F / (2 - WGS84_F)
_E2 = WGS84_F * (2 - WGS84_F)
_E = math.sqrt(_E2)

# UTM scale factor and false easting / northing (south).
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

# Polar stereographic grids: (code, standard parallel in degrees, central meridian in degrees, hemisphere sign).
POLAR_GRIDS = ((3413, 70.0, -45.0, 1), (3031, 71.0, 0.0, -1))

_A_RECT = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_BETA = (_N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96, _N**2 / 48 + _N**3 / 15, 17 * _N**3 / 480)
_DELTA = (2 * _N - 2 * _N**2 / 3 - 2 * _N**3, 7 * _N**2 / 3 - 8 * _N**3 / 5, 56 * _N**3 / 15)


def _lit(v: float) -> str:
    return repr(float(v)) if "e" in repr(float(v)) else f"{float(v)!r}"


def _geodetic_from_conformal(chi: str) -> str:
    terms = " + ".join(f"{_lit(d)} * sin({2 * (j + 1)} * ({chi}))" for j, d in enumerate(_DELTA))
    return f"(({chi}) + {terms})"


def _utm_scaled(x: str, y: str, epsg: str) -> tuple[str, str]:
    """Northing and easting from the zone's origin, as fractions of the rectifying radius."""
    n0 = f"(CASE WHEN ({epsg}) >= 32701 THEN {_lit(UTM_FALSE_NORTHING_SOUTH)} ELSE 0.0 END)"
    scale = _lit(UTM_K0 * _A_RECT)
    xi = f"((({y}) - {n0}) / {scale})"
    return xi, f"((({x}) - {_lit(UTM_FALSE_EASTING)}) / {scale})"


def _utm_sphere(xi: str, eta: str) -> tuple[str, str]:
    """The same two coordinates on the conformal sphere."""
    xi_p = f"({xi} - " + " - ".join(
        f"{_lit(b)} * sin({2 * (j + 1)} * {xi}) * cosh({2 * (j + 1)} * {eta})" for j, b in enumerate(_BETA)) + ")"
    eta_p = f"({eta} - " + " - ".join(
        f"{_lit(b)} * cos({2 * (j + 1)} * {xi}) * sinh({2 * (j + 1)} * {eta})" for j, b in enumerate(_BETA)) + ")"
    return xi_p, eta_p


def utm_inverse(x: str, y: str, epsg: str) -> tuple[str, str]:
    """(lon, lat) in degrees from UTM easting ``x`` and northing ``y`` for the zone and hemisphere in ``epsg``."""
    zone = f"(({epsg}) % 100)"
    xi_p, eta_p = _utm_sphere(*_utm_scaled(x, y, epsg))
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    lon0 = f"(6.0 * {zone} - 183.0)"
    lon = f"({lon0} + degrees(atan2(sinh({eta_p}), cos({xi_p}))))"
    lat = f"degrees({_geodetic_from_conformal(chi)})"
    return lon, lat


def _polar_conformal(x: str, y: str, phi_c_deg: float) -> str:
    """Conformal latitude, north positive, from polar stereographic ``x``, ``y``."""
    phi = math.radians(phi_c_deg)
    tc = math.tan(math.pi / 4 - phi / 2) / ((1 - _E * math.sin(phi)) / (1 + _E * math.sin(phi))) ** (_E / 2)
    mc = math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)
    return f"({_lit(math.pi / 2)} - 2.0 * atan(sqrt(({x}) * ({x}) + ({y}) * ({y})) * {_lit(tc / (WGS84_A * mc))}))"


def polar_inverse(x: str, y: str, phi_c_deg: float, lon0_deg: float, sign: int) -> tuple[str, str]:
    """(lon, lat) in degrees from polar stereographic ``x``, ``y`` with standard parallel ``phi_c_deg``."""
    chi = _polar_conformal(x, y, phi_c_deg)
    lon = f"({_lit(lon0_deg)} + degrees(atan2({x}, {_lit(-sign)} * ({y}))))"
    lat = f"({sign}.0 * degrees({_geodetic_from_conformal(chi)}))"
    return lon, lat


def wrap_longitude(lon: str) -> str:
    return f"(CASE WHEN {lon} > 180.0 THEN {lon} - 360.0 WHEN {lon} < -180.0 THEN {lon} + 360.0 ELSE {lon} END)"


def to_lonlat(x: str = "x", y: str = "y", epsg: str = "epsg") -> tuple[str, str]:
    """SQL for (lon, lat) of projected ``x``, ``y`` under the code in column ``epsg``; NULL for unsupported codes.

    The longitude is not yet wrapped to [-180, 180]; apply :func:`wrap_longitude` to a column holding it, so the
    long expression is not repeated.
    """
    utm_lon, utm_lat = utm_inverse(x, y, epsg)
    is_utm = f"(({epsg}) BETWEEN 32601 AND 32660 OR ({epsg}) BETWEEN 32701 AND 32760)"
    lon_cases = [f"WHEN ({epsg}) = 4326 THEN {x}", f"WHEN {is_utm} THEN {utm_lon}"]
    lat_cases = [f"WHEN ({epsg}) = 4326 THEN {y}", f"WHEN {is_utm} THEN {utm_lat}"]
    for code, phi_c, lon0, sign in POLAR_GRIDS:
        p_lon, p_lat = polar_inverse(x, y, phi_c, lon0, sign)
        lon_cases.append(f"WHEN ({epsg}) = {code} THEN {p_lon}")
        lat_cases.append(f"WHEN ({epsg}) = {code} THEN {p_lat}")
    lon = "(CASE " + " ".join(lon_cases) + " END)"
    lat = "(CASE " + " ".join(lat_cases) + " END)"
    return lon, lat


def add_lonlat(located: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` for projected ``x``, ``y`` under ``epsg``; NULL for unsupported codes.

    The same formulas as :func:`to_lonlat`, staged as columns so that each term is computed once per pixel and the
    generated code stays small enough to be compiled.
    """
    utm = "(epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760)"
    xi, eta = _utm_scaled("x", "y", "epsg")
    polar = {name: [] for name in ("_chi", "_up", "_right", "_lon0", "_sign")}
    for code, phi_c, lon0, sign in POLAR_GRIDS:
        terms = (_polar_conformal("x", "y", phi_c), "x", f"{_lit(-sign)} * y", _lit(lon0), f"{sign}.0")
        for cases, term in zip(polar.values(), terms, strict=True):
            cases.append(f"WHEN epsg = {code} THEN {term}")
    krueger = ("asin(sin(_xi_p) / cosh(_eta_p))", "sinh(_eta_p)", "cos(_xi_p)", "6.0 * (epsg % 100) - 183.0", "1.0")
    either = {
        name: F.expr(f"CASE WHEN {utm} THEN {term} {' '.join(cases)} END")
        for (name, cases), term in zip(polar.items(), krueger, strict=True)
    }
    xi_p, eta_p = _utm_sphere("_xi", "_eta")
    staged = (
        located.withColumns({"_xi": F.expr(xi), "_eta": F.expr(eta)})
        .withColumns({"_xi_p": F.expr(xi_p), "_eta_p": F.expr(eta_p)})
        .withColumns(either)
        .withColumns(
            {
                "lat": F.expr(f"CASE WHEN epsg = 4326 THEN y ELSE _sign * degrees({_geodetic_from_conformal('_chi')}) END"),
                "_lon": F.expr("CASE WHEN epsg = 4326 THEN x ELSE _lon0 + degrees(atan2(_up, _right)) END"),
            }
        )
    )
    return staged.withColumn("lon", F.expr(wrap_longitude("_lon"))).drop("_xi", "_eta", "_xi_p", "_eta_p", *polar, "_lon")
