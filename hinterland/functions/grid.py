"""British National Grid (EPSG:27700) to WGS84 (EPSG:4326) as column expressions.

The method is the one published by the national mapping agency for Great
Britain: the inverse transverse Mercator projection on the Airy 1830
ellipsoid, a seven-parameter Helmert shift of the Cartesian coordinates at
height 0, and an iterative conversion back to latitude and longitude on the
WGS84 ellipsoid. The Helmert shift is good to a few metres.

Each stage is its own named column, so the expression tree stays linear in
the number of stages instead of nesting them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Airy 1830 ellipsoid and the National Grid projection.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
GRID_F0 = 0.9996012717
GRID_LAT0_DEG = 49.0
GRID_LON0_DEG = -2.0
GRID_E0 = 400000.0
GRID_N0 = -100000.0

# Helmert shift OSGB36 -> WGS84: translation in metres, rotation in arc
# seconds, scale in parts per million.
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_R_ARCSEC = (0.150, 0.247, 0.842)
HELMERT_S_PPM = -20.489

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

MERIDIAN_ROUNDS = 5
GEODETIC_ROUNDS = 4


def _airy():
    e2 = (AIRY_A**2 - AIRY_B**2) / AIRY_A**2
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    return e2, n


def _meridional_arc(phi: str) -> str:
    """SQL for the meridional arc from the true origin to latitude ``phi`` (a column name)."""
    _, n = _airy()
    phi0 = math.radians(GRID_LAT0_DEG)
    d, s = f"({phi} - {phi0!r})", f"({phi} + {phi0!r})"
    c1 = 1 + n + 1.25 * n**2 + 1.25 * n**3
    c2 = 3 * n + 3 * n**2 + 21.0 / 8.0 * n**3
    c3 = 15.0 / 8.0 * n**2 + 15.0 / 8.0 * n**3
    c4 = 35.0 / 24.0 * n**3
    return (
        f"{AIRY_B * GRID_F0!r} * ({c1!r} * {d} - {c2!r} * sin({d}) * cos({s})"
        f" + {c3!r} * sin(2 * {d}) * cos(2 * {s}) - {c4!r} * sin(3 * {d}) * cos(3 * {s}))"
    )


def _stages(x: str, y: str) -> list[dict[str, str]]:
    """The conversion as successive groups of named SQL expressions."""
    e2, _ = _airy()
    af0 = AIRY_A * GRID_F0
    phi0 = math.radians(GRID_LAT0_DEG)
    lam0 = math.radians(GRID_LON0_DEG)
    p = "_bng_"
    stages: list[dict[str, str]] = [
        {f"{p}e": f"CAST(`{x}` AS DOUBLE) - {GRID_E0!r}", f"{p}n": f"CAST(`{y}` AS DOUBLE) - ({GRID_N0!r})"},
        {f"{p}phi0": f"{p}n / {af0!r} + {phi0!r}"},
    ]
    for i in range(MERIDIAN_ROUNDS):
        prev = f"{p}phi{i}"
        stages.append({f"{p}phi{i + 1}": f"{prev} + ({p}n - {_meridional_arc(prev)}) / {af0!r}"})
    phi = f"{p}phi{MERIDIAN_ROUNDS}"
    stages.append({f"{p}t": f"tan({phi})", f"{p}sec": f"1.0 / cos({phi})", f"{p}w": f"1.0 - {e2!r} * pow(sin({phi}), 2)"})
    stages.append({f"{p}nu": f"{af0!r} / sqrt({p}w)", f"{p}rho": f"{af0 * (1 - e2)!r} / pow({p}w, 1.5)"})
    t, sec, nu, rho = f"{p}t", f"{p}sec", f"{p}nu", f"{p}rho"
    eta2 = f"({nu} / {rho} - 1.0)"
    t2 = f"({t} * {t})"
    stages.append(
        {
            f"{p}c7": f"{t} / ({rho} * {nu} * 2)",
            f"{p}c8": f"{t} / ({rho} * pow({nu}, 3) * 24) * ({t2} * 3 + {eta2} - {t2} * {eta2} * 9 + 5)",
            f"{p}c9": f"{t} / ({rho} * pow({nu}, 5) * 720) * ({t2} * 90 + {t2} * {t2} * 45 + 61)",
            f"{p}c10": f"{sec} / {nu}",
            f"{p}c11": f"{sec} / (pow({nu}, 3) * 6) * ({nu} / {rho} + {t2} * 2)",
            f"{p}c12": f"{sec} / (pow({nu}, 5) * 120) * ({t2} * 28 + {t2} * {t2} * 24 + 5)",
            f"{p}c12a": f"{sec} / (pow({nu}, 7) * 5040) * ({t2} * 662 + {t2} * {t2} * 1320 + {t2} * {t2} * {t2} * 720 + 61)",
        }
    )
    e = f"{p}e"
    stages.append(
        {
            f"{p}lat36": f"{phi} - {p}c7 * pow({e}, 2) + {p}c8 * pow({e}, 4) - {p}c9 * pow({e}, 6)",
            f"{p}lon36": f"{lam0!r} + {p}c10 * {e} - {p}c11 * pow({e}, 3) + {p}c12 * pow({e}, 5) - {p}c12a * pow({e}, 7)",
        }
    )
    lat36, lon36 = f"{p}lat36", f"{p}lon36"
    stages.append({f"{p}nua": f"{AIRY_A!r} / sqrt(1.0 - {e2!r} * pow(sin({lat36}), 2))"})
    stages.append(
        {
            f"{p}x1": f"{p}nua * cos({lat36}) * cos({lon36})",
            f"{p}y1": f"{p}nua * cos({lat36}) * sin({lon36})",
            f"{p}z1": f"{p}nua * {1 - e2!r} * sin({lat36})",
        }
    )
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (math.radians(v / 3600.0) for v in HELMERT_R_ARCSEC)
    s1 = 1.0 + HELMERT_S_PPM * 1e-6
    x1, y1, z1 = f"{p}x1", f"{p}y1", f"{p}z1"
    stages.append(
        {
            f"{p}x2": f"{tx!r} + {x1} * {s1!r} - {y1} * {rz!r} + {z1} * {ry!r}",
            f"{p}y2": f"({ty!r}) + {x1} * {rz!r} + {y1} * {s1!r} - {z1} * {rx!r}",
            f"{p}z2": f"{tz!r} - {x1} * {ry!r} + {y1} * {rx!r} + {z1} * {s1!r}",
        }
    )
    f = 1.0 / WGS84_INV_F
    e2w = f * (2 - f)
    x2, y2, z2 = f"{p}x2", f"{p}y2", f"{p}z2"
    stages.append({f"{p}p": f"sqrt({x2} * {x2} + {y2} * {y2})"})
    stages.append({f"{p}g0": f"atan2({z2}, {p}p * {1 - e2w!r})"})
    for i in range(GEODETIC_ROUNDS):
        g = f"{p}g{i}"
        nu_w = f"({WGS84_A!r} / sqrt(1.0 - {e2w!r} * pow(sin({g}), 2)))"
        stages.append({f"{p}g{i + 1}": f"atan2({z2} + {e2w!r} * {nu_w} * sin({g}), {p}p)"})
    return stages


def reproject_grid(
    df: DataFrame,
    x: str = "x",
    y: str = "y",
    lat_out: str = "latitude",
    lon_out: str = "longitude",
) -> DataFrame:
    """Append WGS84 ``latitude`` then ``longitude`` (degrees) computed from grid ``x``, ``y``.

    NULL easting or northing gives NULL coordinates. All input columns are kept.
    The stages are SQL expressions, parsed once each.
    """
    out = df
    for stage in _stages(x, y):
        out = out.withColumns({name: F.expr(sql) for name, sql in stage.items()})
    p = "_bng_"
    out = out.withColumns(
        {
            lat_out: F.expr(f"degrees({p}g{GEODETIC_ROUNDS})"),
            lon_out: F.expr(f"degrees(atan2({p}y2, {p}x2))"),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(p)])


def grid_to_wgs84_scalar(easting: float, northing: float) -> tuple[float, float]:
    """The same conversion for one point in plain Python, for checks and tests."""
    e2, n = _airy()
    af0 = AIRY_A * GRID_F0
    phi0 = math.radians(GRID_LAT0_DEG)
    lam0 = math.radians(GRID_LON0_DEG)
    de, dn = easting - GRID_E0, northing - GRID_N0

    def arc(phi):
        d, s = phi - phi0, phi + phi0
        return AIRY_B * GRID_F0 * (
            (1 + n + 1.25 * n**2 + 1.25 * n**3) * d
            - (3 * n + 3 * n**2 + 21.0 / 8.0 * n**3) * math.sin(d) * math.cos(s)
            + (15.0 / 8.0 * n**2 + 15.0 / 8.0 * n**3) * math.sin(2 * d) * math.cos(2 * s)
            - 35.0 / 24.0 * n**3 * math.sin(3 * d) * math.cos(3 * s)
        )

    phi = dn / af0 + phi0
    for _ in range(MERIDIAN_ROUNDS):
        phi = phi + (dn - arc(phi)) / af0
    t, sec = math.tan(phi), 1.0 / math.cos(phi)
    w = 1 - e2 * math.sin(phi) ** 2
    nu, rho = af0 / math.sqrt(w), af0 * (1 - e2) / w**1.5
    eta2 = nu / rho - 1
    lat = (
        phi
        - t / (2 * rho * nu) * de**2
        + t / (24 * rho * nu**3) * (5 + 3 * t**2 + eta2 - 9 * t**2 * eta2) * de**4
        - t / (720 * rho * nu**5) * (61 + 90 * t**2 + 45 * t**4) * de**6
    )
    lon = (
        lam0
        + sec / nu * de
        - sec / (6 * nu**3) * (nu / rho + 2 * t**2) * de**3
        + sec / (120 * nu**5) * (5 + 28 * t**2 + 24 * t**4) * de**5
        - sec / (5040 * nu**7) * (61 + 662 * t**2 + 1320 * t**4 + 720 * t**6) * de**7
    )
    nua = AIRY_A / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    x1 = nua * math.cos(lat) * math.cos(lon)
    y1 = nua * math.cos(lat) * math.sin(lon)
    z1 = nua * (1 - e2) * math.sin(lat)
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (math.radians(v / 3600.0) for v in HELMERT_R_ARCSEC)
    s1 = 1.0 + HELMERT_S_PPM * 1e-6
    x2 = tx + s1 * x1 - rz * y1 + ry * z1
    y2 = ty + rz * x1 + s1 * y1 - rx * z1
    z2 = tz - ry * x1 + rx * y1 + s1 * z1
    f = 1.0 / WGS84_INV_F
    e2w = f * (2 - f)
    p = math.hypot(x2, y2)
    g = math.atan2(z2, p * (1 - e2w))
    for _ in range(GEODETIC_ROUNDS):
        nu_w = WGS84_A / math.sqrt(1 - e2w * math.sin(g) ** 2)
        g = math.atan2(z2 + e2w * nu_w * math.sin(g), p)
    return math.degrees(g), math.degrees(math.atan2(y2, x2))
