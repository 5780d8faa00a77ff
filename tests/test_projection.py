"""Inverse projections recover points placed by independent forward formulas."""

import math

from pyspark.sql import functions as F

from groundshift.operators.projection import to_lonlat, wrap_longitude

A = 6378137.0
FL = 1 / 298.257223563
E = math.sqrt(FL * (2 - FL))


def utm_forward(lat, lon, zone, south):
    """Transverse Mercator forward by the Krüger series in n (the alpha coefficients), UTM parameters."""
    n = FL / (2 - FL)
    big_a = A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16, 13 * n ** 2 / 48 - 3 * n ** 3 / 5, 61 * n ** 3 / 240]
    phi, lam = math.radians(lat), math.radians(lon - (6 * zone - 183))
    c = 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - c * math.atanh(c * math.sin(phi)))
    xi = math.atan2(t, math.cos(lam))
    eta = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    x = 500000.0 + 0.9996 * big_a * (eta + sum(a * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, a in enumerate(alpha, 1)))
    y = 0.9996 * big_a * (xi + sum(a * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, a in enumerate(alpha, 1)))
    return x, y + (10000000.0 if south else 0.0)


def polar_forward(lat, lon, phi_c, lon0, south):
    """Polar stereographic forward with a standard parallel (Snyder's ellipsoidal formulas)."""
    if south:
        lat, lon, phi_c, lon0 = -lat, -lon, -phi_c, -lon0

    def t_of(p):
        return math.tan(math.pi / 4 - p / 2) / ((1 - E * math.sin(p)) / (1 + E * math.sin(p))) ** (E / 2)

    pc = math.radians(phi_c)
    mc = math.cos(pc) / math.sqrt(1 - E * E * math.sin(pc) ** 2)
    rho = A * mc * t_of(math.radians(lat)) / t_of(pc)
    x, y = rho * math.sin(math.radians(lon - lon0)), -rho * math.cos(math.radians(lon - lon0))
    return (-x, -y) if south else (x, y)


def test_inverse_recovers_forward_points(spark):
    cases = []
    for lat, lon in [(0.5, -105.2), (33.9, -118.4), (47.6, -122.3), (-33.9, 151.2), (-54.8, -68.3), (71.9, 25.8), (83.5, 10.1)]:
        zone = int((lon + 180) // 6) + 1
        south = lat < 0
        x, y = utm_forward(lat, lon, zone, south)
        cases.append((x, y, (32700 if south else 32600) + zone, lat, lon))
    for lat, lon in [(75.0, -40.0), (66.5, 120.0), (89.0, -170.0)]:
        x, y = polar_forward(lat, lon, 70.0, -45.0, False)
        cases.append((x, y, 3413, lat, lon))
    for lat, lon in [(-75.0, 0.0), (-66.0, 140.0), (-85.0, -100.0)]:
        x, y = polar_forward(lat, lon, -71.0, 0.0, True)
        cases.append((x, y, 3031, lat, lon))
    cases.append((12.25, -3.5, 4326, -3.5, 12.25))
    df = spark.createDataFrame(cases, "x double, y double, epsg int, lat0 double, lon0 double")
    lon_expr, lat_expr = to_lonlat("x", "y", "epsg")
    got = df.withColumn("_lon", F.expr(lon_expr)).withColumn("lat", F.expr(lat_expr)).withColumn("lon", F.expr(wrap_longitude("_lon")))
    for r in got.collect():
        assert abs(r.lat - r.lat0) < 1e-7, (r.epsg, r.lat, r.lat0)
        assert abs(r.lon - r.lon0) < 1e-7, (r.epsg, r.lon, r.lon0)
