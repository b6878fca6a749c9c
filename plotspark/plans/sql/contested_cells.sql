-- Lattice cells held by two or more site codes and the code that keeps each.
WITH k AS (
  SELECT 6378137.0 AS a, 2 * (1 / 298.257222101) - pow(1 / 298.257222101, 2) AS e2),
q AS (
  SELECT a, e2, sqrt(e2) AS e,
         cos(radians(55.0)) / sqrt(1 - e2 * pow(sin(radians(55.0)), 2)) AS m1,
         cos(radians(65.0)) / sqrt(1 - e2 * pow(sin(radians(65.0)), 2)) AS m2,
         (1 - e2) * (sin(radians(55.0)) / (1 - e2 * pow(sin(radians(55.0)), 2))
           - ln((1 - sqrt(e2) * sin(radians(55.0))) / (1 + sqrt(e2) * sin(radians(55.0)))) / (2 * sqrt(e2))) AS q1,
         (1 - e2) * (sin(radians(65.0)) / (1 - e2 * pow(sin(radians(65.0)), 2))
           - ln((1 - sqrt(e2) * sin(radians(65.0))) / (1 + sqrt(e2) * sin(radians(65.0)))) / (2 * sqrt(e2))) AS q2,
         (1 - e2) * (sin(radians(50.0)) / (1 - e2 * pow(sin(radians(50.0)), 2))
           - ln((1 - sqrt(e2) * sin(radians(50.0))) / (1 + sqrt(e2) * sin(radians(50.0)))) / (2 * sqrt(e2))) AS q0
  FROM k),
cone AS (
  SELECT a, e2, e, (m1 * m1 - m2 * m2) / (q2 - q1) AS n,
         m1 * m1 + (m1 * m1 - m2 * m2) / (q2 - q1) * q1 AS c, q0
  FROM q),
albers AS (
  SELECT a, e2, e, n, c, a * sqrt(c - n * q0) / n AS rho0 FROM cone),
located AS (
  SELECT r.site_code, r.project, r.latitude, r.longitude, r.datum, r.plot_dimensions,
         (1 - e2) * (sin(radians(r.latitude)) / (1 - e2 * pow(sin(radians(r.latitude)), 2))
           - ln((1 - e * sin(radians(r.latitude))) / (1 + e * sin(radians(r.latitude)))) / (2 * e)) AS qq,
         n * radians(((r.longitude + 154.0 + 180.0) - 360.0 * floor((r.longitude + 154.0 + 180.0) / 360.0)) - 180.0) AS theta,
         a, n, c, rho0
  FROM site_register r, albers
  WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL),
xy AS (
  SELECT site_code, project, latitude, longitude, datum, plot_dimensions,
         a * sqrt(c - n * qq) / n * sin(theta) AS x,
         rho0 - a * sqrt(c - n * qq) / n * cos(theta) AS y
  FROM located),
projected AS (
  SELECT * FROM xy WHERE x BETWEEN -2400000 AND 1600000 AND y BETWEEN -400000 AND 2800000),
discs AS (
  SELECT site_code, x, y, CAST(CASE plot_dimensions
         WHEN '5×5' THEN 2 WHEN '6×6' THEN 3
         WHEN '5 radius' THEN 4 WHEN '8×10' THEN 4 WHEN '8×12' THEN 4 WHEN '8×8' THEN 4
         WHEN '10×10' THEN 5 WHEN '10×12' THEN 5 WHEN '12×12' THEN 6
         WHEN '15×15' THEN 7 WHEN '15×18' THEN 7 WHEN '8 radius' THEN 7
         WHEN '18×18' THEN 9 WHEN '10 radius' THEN 9 WHEN '20×20' THEN 10 WHEN '20×100' THEN 10
         WHEN '25×100' THEN 12 WHEN '15 radius' THEN 14 WHEN '30×30' THEN 15 WHEN '20 radius' THEN 19
         WHEN '23 radius' THEN 22 WHEN '50×50' THEN 25 WHEN '30 radius' THEN 29
         WHEN '34.7 radius' THEN 34 WHEN '804 radius' THEN 804 ELSE 0 END AS INTEGER) AS radius,
         CASE WHEN project = 'INVT' THEN 20 ELSE 2 END AS cell_size
  FROM projected),
held AS (
  -- brute force: every lattice cell of the disc's bounding box, kept when its centre is inside
  SELECT DISTINCT d.site_code, d.cell_size, c.c, r.r
  FROM (SELECT DISTINCT * FROM discs WHERE radius > 0 AND site_code IS NOT NULL) d,
       LATERAL generate_series(CAST(floor((d.x - d.radius + 2400000) / d.cell_size) AS BIGINT),
                               CAST(floor((d.x + d.radius + 2400000) / d.cell_size) AS BIGINT)) AS c(c),
       LATERAL generate_series(CAST(floor((2800000 - d.y - d.radius) / d.cell_size) AS BIGINT),
                               CAST(floor((2800000 - d.y + d.radius) / d.cell_size) AS BIGINT)) AS r(r)
  WHERE c.c >= 0 AND r.r >= 0
    AND (-2400000 + (c.c + 0.5) * d.cell_size - d.x) * (-2400000 + (c.c + 0.5) * d.cell_size - d.x)
      + (2800000 - (r.r + 0.5) * d.cell_size - d.y) * (2800000 - (r.r + 0.5) * d.cell_size - d.y)
      <= CAST(d.radius AS DOUBLE) * d.radius
    AND -2400000 + (c.c + 0.5) * d.cell_size <= 1600000
    AND 2800000 - (r.r + 0.5) * d.cell_size >= -400000),
cells AS (
  SELECT cell_size, c, r, min(site_code) AS owner, count(DISTINCT site_code) AS n_sites,
         -2400000 + (c + 0.5) * cell_size AS x, 2800000 - (r + 0.5) * cell_size AS y
  FROM held GROUP BY cell_size, c, r),
points AS (
  SELECT owner AS site_code, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y,
         CAST(cell_size AS INTEGER) AS cell_size,
         chr(CAST(65 + floor((2800000 - y) / 10) // 40000 AS INTEGER))
           || lpad(CAST(CAST(floor((x + 2400000) / 10) AS BIGINT) // 40000 AS VARCHAR), 2, '0') AS tile
  FROM cells)
SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y, CAST(cell_size AS INTEGER) AS cell_size, n_sites, owner FROM cells WHERE n_sites >= 2
