-- fragment
-- Area centroids converted from national-grid x, y to WGS84 latitude and longitude:
-- inverse transverse Mercator on Airy 1830, Helmert shift, WGS84 geodetic.
bng_0 AS (
  SELECT *, x - 400000.0 AS bng_e, y - (-100000.0) AS bng_n,
         (y - (-100000.0)) / 6375020.480988971 + 0.8552113334772214 AS bng_phi0
  FROM area_centroids
),
bng_1 AS (
  SELECT *, bng_phi0 + (bng_n - 6353722.489488311 * (1.0016767257673973 * (bng_phi0 - 0.8552113334772214) - 0.0050280722824740985 * sin((bng_phi0 - 0.8552113334772214)) * cos((bng_phi0 + 0.8552113334772214)) + 5.258157614724851e-06 * sin(2 * (bng_phi0 - 0.8552113334772214)) * cos(2 * (bng_phi0 + 0.8552113334772214)) - 6.831502002843111e-09 * sin(3 * (bng_phi0 - 0.8552113334772214)) * cos(3 * (bng_phi0 + 0.8552113334772214)))) / 6375020.480988971 AS bng_phi1
  FROM bng_0
),
bng_2 AS (
  SELECT *, bng_phi1 + (bng_n - 6353722.489488311 * (1.0016767257673973 * (bng_phi1 - 0.8552113334772214) - 0.0050280722824740985 * sin((bng_phi1 - 0.8552113334772214)) * cos((bng_phi1 + 0.8552113334772214)) + 5.258157614724851e-06 * sin(2 * (bng_phi1 - 0.8552113334772214)) * cos(2 * (bng_phi1 + 0.8552113334772214)) - 6.831502002843111e-09 * sin(3 * (bng_phi1 - 0.8552113334772214)) * cos(3 * (bng_phi1 + 0.8552113334772214)))) / 6375020.480988971 AS bng_phi2
  FROM bng_1
),
bng_3 AS (
  SELECT *, bng_phi2 + (bng_n - 6353722.489488311 * (1.0016767257673973 * (bng_phi2 - 0.8552113334772214) - 0.0050280722824740985 * sin((bng_phi2 - 0.8552113334772214)) * cos((bng_phi2 + 0.8552113334772214)) + 5.258157614724851e-06 * sin(2 * (bng_phi2 - 0.8552113334772214)) * cos(2 * (bng_phi2 + 0.8552113334772214)) - 6.831502002843111e-09 * sin(3 * (bng_phi2 - 0.8552113334772214)) * cos(3 * (bng_phi2 + 0.8552113334772214)))) / 6375020.480988971 AS bng_phi3
  FROM bng_2
),
bng_4 AS (
  SELECT *, bng_phi3 + (bng_n - 6353722.489488311 * (1.0016767257673973 * (bng_phi3 - 0.8552113334772214) - 0.0050280722824740985 * sin((bng_phi3 - 0.8552113334772214)) * cos((bng_phi3 + 0.8552113334772214)) + 5.258157614724851e-06 * sin(2 * (bng_phi3 - 0.8552113334772214)) * cos(2 * (bng_phi3 + 0.8552113334772214)) - 6.831502002843111e-09 * sin(3 * (bng_phi3 - 0.8552113334772214)) * cos(3 * (bng_phi3 + 0.8552113334772214)))) / 6375020.480988971 AS bng_phi4
  FROM bng_3
),
bng_5 AS (
  SELECT *, bng_phi4 + (bng_n - 6353722.489488311 * (1.0016767257673973 * (bng_phi4 - 0.8552113334772214) - 0.0050280722824740985 * sin((bng_phi4 - 0.8552113334772214)) * cos((bng_phi4 + 0.8552113334772214)) + 5.258157614724851e-06 * sin(2 * (bng_phi4 - 0.8552113334772214)) * cos(2 * (bng_phi4 + 0.8552113334772214)) - 6.831502002843111e-09 * sin(3 * (bng_phi4 - 0.8552113334772214)) * cos(3 * (bng_phi4 + 0.8552113334772214)))) / 6375020.480988971 AS bng_phi5
  FROM bng_4
),
bng_w AS (
  SELECT *, tan(bng_phi5) AS bng_t, 1.0 / cos(bng_phi5) AS bng_sec,
         1.0 - 0.006670540074149084 * pow(sin(bng_phi5), 2) AS bng_ww
  FROM bng_5
),
bng_nu AS (
  SELECT *, 6375020.480988971 / sqrt(bng_ww) AS bng_nu, 6332495.651397012 / pow(bng_ww, 1.5) AS bng_rho
  FROM bng_w
),
bng_c AS (
  SELECT *,
    bng_t / (bng_rho * bng_nu * 2) AS c7,
    bng_t / (bng_rho * pow(bng_nu, 3) * 24) * (bng_t * bng_t * 3 + (bng_nu / bng_rho - 1.0) - bng_t * bng_t * (bng_nu / bng_rho - 1.0) * 9 + 5) AS c8,
    bng_t / (bng_rho * pow(bng_nu, 5) * 720) * (bng_t * bng_t * 90 + bng_t * bng_t * bng_t * bng_t * 45 + 61) AS c9,
    bng_sec / bng_nu AS c10,
    bng_sec / (pow(bng_nu, 3) * 6) * (bng_nu / bng_rho + bng_t * bng_t * 2) AS c11,
    bng_sec / (pow(bng_nu, 5) * 120) * (bng_t * bng_t * 28 + bng_t * bng_t * bng_t * bng_t * 24 + 5) AS c12,
    bng_sec / (pow(bng_nu, 7) * 5040) * (bng_t * bng_t * 662 + bng_t * bng_t * bng_t * bng_t * 1320 + bng_t * bng_t * bng_t * bng_t * bng_t * bng_t * 720 + 61) AS c12a
  FROM bng_nu
),
bng_36 AS (
  SELECT *,
    bng_phi5 - c7 * pow(bng_e, 2) + c8 * pow(bng_e, 4) - c9 * pow(bng_e, 6) AS lat36,
    -0.03490658503988659 + c10 * bng_e - c11 * pow(bng_e, 3) + c12 * pow(bng_e, 5) - c12a * pow(bng_e, 7) AS lon36
  FROM bng_c
),
bng_xyz AS (
  SELECT *, 6377563.396 / sqrt(1.0 - 0.006670540074149084 * pow(sin(lat36), 2)) AS nua FROM bng_36
),
bng_xyz1 AS (
  SELECT *, nua * cos(lat36) * cos(lon36) AS x1, nua * cos(lat36) * sin(lon36) AS y1,
         nua * 0.9933294599258509 * sin(lat36) AS z1
  FROM bng_xyz
),
bng_xyz2 AS (
  SELECT *,
    446.448 + x1 * 0.999979511 - y1 * 4.082131194942293e-06 + z1 * 1.1974897923405538e-06 AS x2,
    -125.157 + x1 * 4.082131194942293e-06 + y1 * 0.999979511 - z1 * 7.272205216643039e-07 AS y2,
    542.06 - x1 * 1.1974897923405538e-06 + y1 * 7.272205216643039e-07 + z1 * 0.999979511 AS z2
  FROM bng_xyz1
),
bng_g0 AS (
  SELECT *, sqrt(x2 * x2 + y2 * y2) AS pp, atan2(z2, sqrt(x2 * x2 + y2 * y2) * 0.9933056200098587) AS g0 FROM bng_xyz2
),
bng_g1 AS (
  SELECT *, atan2(z2 + 0.0066943799901413165 * (6378137.0 / sqrt(1.0 - 0.0066943799901413165 * pow(sin(g0), 2))) * sin(g0), pp) AS g1
  FROM bng_g0
),
bng_g2 AS (
  SELECT *, atan2(z2 + 0.0066943799901413165 * (6378137.0 / sqrt(1.0 - 0.0066943799901413165 * pow(sin(g1), 2))) * sin(g1), pp) AS g2
  FROM bng_g1
),
bng_g3 AS (
  SELECT *, atan2(z2 + 0.0066943799901413165 * (6378137.0 / sqrt(1.0 - 0.0066943799901413165 * pow(sin(g2), 2))) * sin(g2), pp) AS g3
  FROM bng_g2
),
bng_g4 AS (
  SELECT *, atan2(z2 + 0.0066943799901413165 * (6378137.0 / sqrt(1.0 - 0.0066943799901413165 * pow(sin(g3), 2))) * sin(g3), pp) AS g4
  FROM bng_g3
),
centroids_wgs84 AS (
  SELECT fid, oa21cd, globalid, x, y, degrees(g4) AS latitude, degrees(atan2(y2, x2)) AS longitude
  FROM bng_g4
)
