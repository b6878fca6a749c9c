-- Register rows projected to Alaska Albers metres (EPSG:3338) and kept inside the grid extent.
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
  SELECT * FROM xy WHERE x BETWEEN -2400000 AND 1600000 AND y BETWEEN -400000 AND 2800000)
SELECT * FROM projected
