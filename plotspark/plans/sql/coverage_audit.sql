-- Registered codes (NULL one value) missing from each product, NULL matching NULL.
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
,
sampled AS (
  SELECT p.site_code, p.x, p.y, p.cell_size, p.tile, c.col IS NOT NULL AS on_raster, c.aspect, c.wetness, c.elevation, c.slope, c.roughness, c.exposure, c.area, c.relief, c.position, c.radiation, c.vh, c.vv, c.shortIR1_06, c.shortIR2_06, c.blue_06, c.green_06, c.red_06, c.redge1_06, c.redge2_06, c.redge3_06, c.nearIR_06, c.redge4_06, c.evi2_06, c.nbr_06, c.ndmi_06, c.ndsi_06, c.ndvi_06, c.ndwi_06, c.shortIR1_07, c.shortIR2_07, c.blue_07, c.green_07, c.red_07, c.redge1_07, c.redge2_07, c.redge3_07, c.nearIR_07, c.redge4_07, c.evi2_07, c.nbr_07, c.ndmi_07, c.ndsi_07, c.ndvi_07, c.ndwi_07, c.shortIR1_08, c.shortIR2_08, c.blue_08, c.green_08, c.red_08, c.redge1_08, c.redge2_08, c.redge3_08, c.nearIR_08, c.redge4_08, c.evi2_08, c.nbr_08, c.ndmi_08, c.ndsi_08, c.ndvi_08, c.ndwi_08, c.lstWarmth, c.precip, c.summerWarmth, c.januaryMin, c.fireYear
  FROM points p
  LEFT JOIN raster_cells c
    ON c.tile = p.tile AND c.col = CAST(floor((p.x + 2400000) / 10) AS BIGINT)
   AND c.row = CAST(floor((2800000 - p.y) / 10) AS BIGINT)),
tiles AS (
  SELECT tile, site_code,
         CASE WHEN count(aspect) = count(*) THEN CAST(round_even(avg(aspect), 0) AS BIGINT) END AS aspect,
         CASE WHEN count(wetness) = count(*) THEN CAST(round_even(avg(wetness), 0) AS BIGINT) END AS wetness,
         CASE WHEN count(elevation) = count(*) THEN CAST(round_even(avg(elevation), 0) AS BIGINT) END AS elevation,
         CASE WHEN count(slope) = count(*) THEN CAST(round_even(avg(slope), 0) AS BIGINT) END AS slope,
         CASE WHEN count(roughness) = count(*) THEN CAST(round_even(avg(roughness), 0) AS BIGINT) END AS roughness,
         CASE WHEN count(exposure) = count(*) THEN CAST(round_even(avg(exposure), 0) AS BIGINT) END AS exposure,
         CASE WHEN count(area) = count(*) THEN CAST(round_even(avg(area), 0) AS BIGINT) END AS area,
         CASE WHEN count(relief) = count(*) THEN CAST(round_even(avg(relief), 0) AS BIGINT) END AS relief,
         CASE WHEN count(position) = count(*) THEN CAST(round_even(avg(position), 0) AS BIGINT) END AS position,
         CASE WHEN count(radiation) = count(*) THEN CAST(round_even(avg(radiation), 0) AS BIGINT) END AS radiation,
         CASE WHEN count(vh) = count(*) THEN CAST(round_even(avg(vh), 0) AS BIGINT) END AS vh,
         CASE WHEN count(vv) = count(*) THEN CAST(round_even(avg(vv), 0) AS BIGINT) END AS vv,
         CASE WHEN count(shortIR1_06) = count(*) THEN CAST(round_even(avg(shortIR1_06), 0) AS BIGINT) END AS shortIR1_06,
         CASE WHEN count(shortIR2_06) = count(*) THEN CAST(round_even(avg(shortIR2_06), 0) AS BIGINT) END AS shortIR2_06,
         CASE WHEN count(blue_06) = count(*) THEN CAST(round_even(avg(blue_06), 0) AS BIGINT) END AS blue_06,
         CASE WHEN count(green_06) = count(*) THEN CAST(round_even(avg(green_06), 0) AS BIGINT) END AS green_06,
         CASE WHEN count(red_06) = count(*) THEN CAST(round_even(avg(red_06), 0) AS BIGINT) END AS red_06,
         CASE WHEN count(redge1_06) = count(*) THEN CAST(round_even(avg(redge1_06), 0) AS BIGINT) END AS redge1_06,
         CASE WHEN count(redge2_06) = count(*) THEN CAST(round_even(avg(redge2_06), 0) AS BIGINT) END AS redge2_06,
         CASE WHEN count(redge3_06) = count(*) THEN CAST(round_even(avg(redge3_06), 0) AS BIGINT) END AS redge3_06,
         CASE WHEN count(nearIR_06) = count(*) THEN CAST(round_even(avg(nearIR_06), 0) AS BIGINT) END AS nearIR_06,
         CASE WHEN count(redge4_06) = count(*) THEN CAST(round_even(avg(redge4_06), 0) AS BIGINT) END AS redge4_06,
         CASE WHEN count(evi2_06) = count(*) THEN CAST(round_even(avg(evi2_06), 0) AS BIGINT) END AS evi2_06,
         CASE WHEN count(nbr_06) = count(*) THEN CAST(round_even(avg(nbr_06), 0) AS BIGINT) END AS nbr_06,
         CASE WHEN count(ndmi_06) = count(*) THEN CAST(round_even(avg(ndmi_06), 0) AS BIGINT) END AS ndmi_06,
         CASE WHEN count(ndsi_06) = count(*) THEN CAST(round_even(avg(ndsi_06), 0) AS BIGINT) END AS ndsi_06,
         CASE WHEN count(ndvi_06) = count(*) THEN CAST(round_even(avg(ndvi_06), 0) AS BIGINT) END AS ndvi_06,
         CASE WHEN count(ndwi_06) = count(*) THEN CAST(round_even(avg(ndwi_06), 0) AS BIGINT) END AS ndwi_06,
         CASE WHEN count(shortIR1_07) = count(*) THEN CAST(round_even(avg(shortIR1_07), 0) AS BIGINT) END AS shortIR1_07,
         CASE WHEN count(shortIR2_07) = count(*) THEN CAST(round_even(avg(shortIR2_07), 0) AS BIGINT) END AS shortIR2_07,
         CASE WHEN count(blue_07) = count(*) THEN CAST(round_even(avg(blue_07), 0) AS BIGINT) END AS blue_07,
         CASE WHEN count(green_07) = count(*) THEN CAST(round_even(avg(green_07), 0) AS BIGINT) END AS green_07,
         CASE WHEN count(red_07) = count(*) THEN CAST(round_even(avg(red_07), 0) AS BIGINT) END AS red_07,
         CASE WHEN count(redge1_07) = count(*) THEN CAST(round_even(avg(redge1_07), 0) AS BIGINT) END AS redge1_07,
         CASE WHEN count(redge2_07) = count(*) THEN CAST(round_even(avg(redge2_07), 0) AS BIGINT) END AS redge2_07,
         CASE WHEN count(redge3_07) = count(*) THEN CAST(round_even(avg(redge3_07), 0) AS BIGINT) END AS redge3_07,
         CASE WHEN count(nearIR_07) = count(*) THEN CAST(round_even(avg(nearIR_07), 0) AS BIGINT) END AS nearIR_07,
         CASE WHEN count(redge4_07) = count(*) THEN CAST(round_even(avg(redge4_07), 0) AS BIGINT) END AS redge4_07,
         CASE WHEN count(evi2_07) = count(*) THEN CAST(round_even(avg(evi2_07), 0) AS BIGINT) END AS evi2_07,
         CASE WHEN count(nbr_07) = count(*) THEN CAST(round_even(avg(nbr_07), 0) AS BIGINT) END AS nbr_07,
         CASE WHEN count(ndmi_07) = count(*) THEN CAST(round_even(avg(ndmi_07), 0) AS BIGINT) END AS ndmi_07,
         CASE WHEN count(ndsi_07) = count(*) THEN CAST(round_even(avg(ndsi_07), 0) AS BIGINT) END AS ndsi_07,
         CASE WHEN count(ndvi_07) = count(*) THEN CAST(round_even(avg(ndvi_07), 0) AS BIGINT) END AS ndvi_07,
         CASE WHEN count(ndwi_07) = count(*) THEN CAST(round_even(avg(ndwi_07), 0) AS BIGINT) END AS ndwi_07,
         CASE WHEN count(shortIR1_08) = count(*) THEN CAST(round_even(avg(shortIR1_08), 0) AS BIGINT) END AS shortIR1_08,
         CASE WHEN count(shortIR2_08) = count(*) THEN CAST(round_even(avg(shortIR2_08), 0) AS BIGINT) END AS shortIR2_08,
         CASE WHEN count(blue_08) = count(*) THEN CAST(round_even(avg(blue_08), 0) AS BIGINT) END AS blue_08,
         CASE WHEN count(green_08) = count(*) THEN CAST(round_even(avg(green_08), 0) AS BIGINT) END AS green_08,
         CASE WHEN count(red_08) = count(*) THEN CAST(round_even(avg(red_08), 0) AS BIGINT) END AS red_08,
         CASE WHEN count(redge1_08) = count(*) THEN CAST(round_even(avg(redge1_08), 0) AS BIGINT) END AS redge1_08,
         CASE WHEN count(redge2_08) = count(*) THEN CAST(round_even(avg(redge2_08), 0) AS BIGINT) END AS redge2_08,
         CASE WHEN count(redge3_08) = count(*) THEN CAST(round_even(avg(redge3_08), 0) AS BIGINT) END AS redge3_08,
         CASE WHEN count(nearIR_08) = count(*) THEN CAST(round_even(avg(nearIR_08), 0) AS BIGINT) END AS nearIR_08,
         CASE WHEN count(redge4_08) = count(*) THEN CAST(round_even(avg(redge4_08), 0) AS BIGINT) END AS redge4_08,
         CASE WHEN count(evi2_08) = count(*) THEN CAST(round_even(avg(evi2_08), 0) AS BIGINT) END AS evi2_08,
         CASE WHEN count(nbr_08) = count(*) THEN CAST(round_even(avg(nbr_08), 0) AS BIGINT) END AS nbr_08,
         CASE WHEN count(ndmi_08) = count(*) THEN CAST(round_even(avg(ndmi_08), 0) AS BIGINT) END AS ndmi_08,
         CASE WHEN count(ndsi_08) = count(*) THEN CAST(round_even(avg(ndsi_08), 0) AS BIGINT) END AS ndsi_08,
         CASE WHEN count(ndvi_08) = count(*) THEN CAST(round_even(avg(ndvi_08), 0) AS BIGINT) END AS ndvi_08,
         CASE WHEN count(ndwi_08) = count(*) THEN CAST(round_even(avg(ndwi_08), 0) AS BIGINT) END AS ndwi_08,
         CASE WHEN count(lstWarmth) = count(*) THEN CAST(round_even(avg(lstWarmth), 0) AS BIGINT) END AS lstWarmth,
         CASE WHEN count(precip) = count(*) THEN CAST(round_even(avg(precip), 0) AS BIGINT) END AS precip,
         CASE WHEN count(summerWarmth) = count(*) THEN CAST(round_even(avg(summerWarmth), 0) AS BIGINT) END AS summerWarmth,
         CASE WHEN count(januaryMin) = count(*) THEN CAST(round_even(avg(januaryMin), 0) AS BIGINT) END AS januaryMin,
         CASE WHEN count(fireYear) = count(*) THEN CAST(round_even(max(fireYear), 0) AS BIGINT) END AS fireYear,
         count(*) AS num_points
  FROM (SELECT * FROM sampled WHERE cell_size = 20 AND aspect IS NOT NULL AND wetness IS NOT NULL AND elevation IS NOT NULL AND slope IS NOT NULL AND roughness IS NOT NULL AND exposure IS NOT NULL AND area IS NOT NULL AND relief IS NOT NULL AND position IS NOT NULL AND radiation IS NOT NULL AND vh IS NOT NULL AND vv IS NOT NULL AND shortIR1_06 IS NOT NULL AND shortIR2_06 IS NOT NULL AND blue_06 IS NOT NULL AND green_06 IS NOT NULL AND red_06 IS NOT NULL AND redge1_06 IS NOT NULL AND redge2_06 IS NOT NULL AND redge3_06 IS NOT NULL AND nearIR_06 IS NOT NULL AND redge4_06 IS NOT NULL AND evi2_06 IS NOT NULL AND nbr_06 IS NOT NULL AND ndmi_06 IS NOT NULL AND ndsi_06 IS NOT NULL AND ndvi_06 IS NOT NULL AND ndwi_06 IS NOT NULL AND shortIR1_07 IS NOT NULL AND shortIR2_07 IS NOT NULL AND blue_07 IS NOT NULL AND green_07 IS NOT NULL AND red_07 IS NOT NULL AND redge1_07 IS NOT NULL AND redge2_07 IS NOT NULL AND redge3_07 IS NOT NULL AND nearIR_07 IS NOT NULL AND redge4_07 IS NOT NULL AND evi2_07 IS NOT NULL AND nbr_07 IS NOT NULL AND ndmi_07 IS NOT NULL AND ndsi_07 IS NOT NULL AND ndvi_07 IS NOT NULL AND ndwi_07 IS NOT NULL AND shortIR1_08 IS NOT NULL AND shortIR2_08 IS NOT NULL AND blue_08 IS NOT NULL AND green_08 IS NOT NULL AND red_08 IS NOT NULL AND redge1_08 IS NOT NULL AND redge2_08 IS NOT NULL AND redge3_08 IS NOT NULL AND nearIR_08 IS NOT NULL AND redge4_08 IS NOT NULL AND evi2_08 IS NOT NULL AND nbr_08 IS NOT NULL AND ndmi_08 IS NOT NULL AND ndsi_08 IS NOT NULL AND ndvi_08 IS NOT NULL AND ndwi_08 IS NOT NULL AND lstWarmth IS NOT NULL AND precip IS NOT NULL AND summerWarmth IS NOT NULL AND januaryMin IS NOT NULL AND fireYear IS NOT NULL) GROUP BY tile, site_code),
rollup AS (
  SELECT site_code,
         CASE WHEN count(aspect) = count(*) THEN CAST(round_even(avg(aspect), 0) AS BIGINT) END AS aspect,
         CASE WHEN count(wetness) = count(*) THEN CAST(round_even(avg(wetness), 0) AS BIGINT) END AS wetness,
         CASE WHEN count(elevation) = count(*) THEN CAST(round_even(avg(elevation), 0) AS BIGINT) END AS elevation,
         CASE WHEN count(slope) = count(*) THEN CAST(round_even(avg(slope), 0) AS BIGINT) END AS slope,
         CASE WHEN count(roughness) = count(*) THEN CAST(round_even(avg(roughness), 0) AS BIGINT) END AS roughness,
         CASE WHEN count(exposure) = count(*) THEN CAST(round_even(avg(exposure), 0) AS BIGINT) END AS exposure,
         CASE WHEN count(area) = count(*) THEN CAST(round_even(avg(area), 0) AS BIGINT) END AS area,
         CASE WHEN count(relief) = count(*) THEN CAST(round_even(avg(relief), 0) AS BIGINT) END AS relief,
         CASE WHEN count(position) = count(*) THEN CAST(round_even(avg(position), 0) AS BIGINT) END AS position,
         CASE WHEN count(radiation) = count(*) THEN CAST(round_even(avg(radiation), 0) AS BIGINT) END AS radiation,
         CASE WHEN count(vh) = count(*) THEN CAST(round_even(avg(vh), 0) AS BIGINT) END AS vh,
         CASE WHEN count(vv) = count(*) THEN CAST(round_even(avg(vv), 0) AS BIGINT) END AS vv,
         CASE WHEN count(shortIR1_06) = count(*) THEN CAST(round_even(avg(shortIR1_06), 0) AS BIGINT) END AS shortIR1_06,
         CASE WHEN count(shortIR2_06) = count(*) THEN CAST(round_even(avg(shortIR2_06), 0) AS BIGINT) END AS shortIR2_06,
         CASE WHEN count(blue_06) = count(*) THEN CAST(round_even(avg(blue_06), 0) AS BIGINT) END AS blue_06,
         CASE WHEN count(green_06) = count(*) THEN CAST(round_even(avg(green_06), 0) AS BIGINT) END AS green_06,
         CASE WHEN count(red_06) = count(*) THEN CAST(round_even(avg(red_06), 0) AS BIGINT) END AS red_06,
         CASE WHEN count(redge1_06) = count(*) THEN CAST(round_even(avg(redge1_06), 0) AS BIGINT) END AS redge1_06,
         CASE WHEN count(redge2_06) = count(*) THEN CAST(round_even(avg(redge2_06), 0) AS BIGINT) END AS redge2_06,
         CASE WHEN count(redge3_06) = count(*) THEN CAST(round_even(avg(redge3_06), 0) AS BIGINT) END AS redge3_06,
         CASE WHEN count(nearIR_06) = count(*) THEN CAST(round_even(avg(nearIR_06), 0) AS BIGINT) END AS nearIR_06,
         CASE WHEN count(redge4_06) = count(*) THEN CAST(round_even(avg(redge4_06), 0) AS BIGINT) END AS redge4_06,
         CASE WHEN count(evi2_06) = count(*) THEN CAST(round_even(avg(evi2_06), 0) AS BIGINT) END AS evi2_06,
         CASE WHEN count(nbr_06) = count(*) THEN CAST(round_even(avg(nbr_06), 0) AS BIGINT) END AS nbr_06,
         CASE WHEN count(ndmi_06) = count(*) THEN CAST(round_even(avg(ndmi_06), 0) AS BIGINT) END AS ndmi_06,
         CASE WHEN count(ndsi_06) = count(*) THEN CAST(round_even(avg(ndsi_06), 0) AS BIGINT) END AS ndsi_06,
         CASE WHEN count(ndvi_06) = count(*) THEN CAST(round_even(avg(ndvi_06), 0) AS BIGINT) END AS ndvi_06,
         CASE WHEN count(ndwi_06) = count(*) THEN CAST(round_even(avg(ndwi_06), 0) AS BIGINT) END AS ndwi_06,
         CASE WHEN count(shortIR1_07) = count(*) THEN CAST(round_even(avg(shortIR1_07), 0) AS BIGINT) END AS shortIR1_07,
         CASE WHEN count(shortIR2_07) = count(*) THEN CAST(round_even(avg(shortIR2_07), 0) AS BIGINT) END AS shortIR2_07,
         CASE WHEN count(blue_07) = count(*) THEN CAST(round_even(avg(blue_07), 0) AS BIGINT) END AS blue_07,
         CASE WHEN count(green_07) = count(*) THEN CAST(round_even(avg(green_07), 0) AS BIGINT) END AS green_07,
         CASE WHEN count(red_07) = count(*) THEN CAST(round_even(avg(red_07), 0) AS BIGINT) END AS red_07,
         CASE WHEN count(redge1_07) = count(*) THEN CAST(round_even(avg(redge1_07), 0) AS BIGINT) END AS redge1_07,
         CASE WHEN count(redge2_07) = count(*) THEN CAST(round_even(avg(redge2_07), 0) AS BIGINT) END AS redge2_07,
         CASE WHEN count(redge3_07) = count(*) THEN CAST(round_even(avg(redge3_07), 0) AS BIGINT) END AS redge3_07,
         CASE WHEN count(nearIR_07) = count(*) THEN CAST(round_even(avg(nearIR_07), 0) AS BIGINT) END AS nearIR_07,
         CASE WHEN count(redge4_07) = count(*) THEN CAST(round_even(avg(redge4_07), 0) AS BIGINT) END AS redge4_07,
         CASE WHEN count(evi2_07) = count(*) THEN CAST(round_even(avg(evi2_07), 0) AS BIGINT) END AS evi2_07,
         CASE WHEN count(nbr_07) = count(*) THEN CAST(round_even(avg(nbr_07), 0) AS BIGINT) END AS nbr_07,
         CASE WHEN count(ndmi_07) = count(*) THEN CAST(round_even(avg(ndmi_07), 0) AS BIGINT) END AS ndmi_07,
         CASE WHEN count(ndsi_07) = count(*) THEN CAST(round_even(avg(ndsi_07), 0) AS BIGINT) END AS ndsi_07,
         CASE WHEN count(ndvi_07) = count(*) THEN CAST(round_even(avg(ndvi_07), 0) AS BIGINT) END AS ndvi_07,
         CASE WHEN count(ndwi_07) = count(*) THEN CAST(round_even(avg(ndwi_07), 0) AS BIGINT) END AS ndwi_07,
         CASE WHEN count(shortIR1_08) = count(*) THEN CAST(round_even(avg(shortIR1_08), 0) AS BIGINT) END AS shortIR1_08,
         CASE WHEN count(shortIR2_08) = count(*) THEN CAST(round_even(avg(shortIR2_08), 0) AS BIGINT) END AS shortIR2_08,
         CASE WHEN count(blue_08) = count(*) THEN CAST(round_even(avg(blue_08), 0) AS BIGINT) END AS blue_08,
         CASE WHEN count(green_08) = count(*) THEN CAST(round_even(avg(green_08), 0) AS BIGINT) END AS green_08,
         CASE WHEN count(red_08) = count(*) THEN CAST(round_even(avg(red_08), 0) AS BIGINT) END AS red_08,
         CASE WHEN count(redge1_08) = count(*) THEN CAST(round_even(avg(redge1_08), 0) AS BIGINT) END AS redge1_08,
         CASE WHEN count(redge2_08) = count(*) THEN CAST(round_even(avg(redge2_08), 0) AS BIGINT) END AS redge2_08,
         CASE WHEN count(redge3_08) = count(*) THEN CAST(round_even(avg(redge3_08), 0) AS BIGINT) END AS redge3_08,
         CASE WHEN count(nearIR_08) = count(*) THEN CAST(round_even(avg(nearIR_08), 0) AS BIGINT) END AS nearIR_08,
         CASE WHEN count(redge4_08) = count(*) THEN CAST(round_even(avg(redge4_08), 0) AS BIGINT) END AS redge4_08,
         CASE WHEN count(evi2_08) = count(*) THEN CAST(round_even(avg(evi2_08), 0) AS BIGINT) END AS evi2_08,
         CASE WHEN count(nbr_08) = count(*) THEN CAST(round_even(avg(nbr_08), 0) AS BIGINT) END AS nbr_08,
         CASE WHEN count(ndmi_08) = count(*) THEN CAST(round_even(avg(ndmi_08), 0) AS BIGINT) END AS ndmi_08,
         CASE WHEN count(ndsi_08) = count(*) THEN CAST(round_even(avg(ndsi_08), 0) AS BIGINT) END AS ndsi_08,
         CASE WHEN count(ndvi_08) = count(*) THEN CAST(round_even(avg(ndvi_08), 0) AS BIGINT) END AS ndvi_08,
         CASE WHEN count(ndwi_08) = count(*) THEN CAST(round_even(avg(ndwi_08), 0) AS BIGINT) END AS ndwi_08,
         CASE WHEN count(lstWarmth) = count(*) THEN CAST(round_even(avg(lstWarmth), 0) AS BIGINT) END AS lstWarmth,
         CASE WHEN count(precip) = count(*) THEN CAST(round_even(avg(precip), 0) AS BIGINT) END AS precip,
         CASE WHEN count(summerWarmth) = count(*) THEN CAST(round_even(avg(summerWarmth), 0) AS BIGINT) END AS summerWarmth,
         CASE WHEN count(januaryMin) = count(*) THEN CAST(round_even(avg(januaryMin), 0) AS BIGINT) END AS januaryMin,
         CASE WHEN count(fireYear) = count(*) THEN CAST(round_even(max(fireYear), 0) AS BIGINT) END AS fireYear,
         CAST(sum(num_points) AS BIGINT) AS num_points
  FROM tiles GROUP BY site_code),
zonal AS (
  SELECT tile, site_code,
         CASE WHEN count(aspect) = count(*) THEN CAST(round_even(avg(aspect), 0) AS BIGINT) END AS aspect,
         CASE WHEN count(wetness) = count(*) THEN CAST(round_even(avg(wetness), 0) AS BIGINT) END AS wetness,
         CASE WHEN count(elevation) = count(*) THEN CAST(round_even(avg(elevation), 0) AS BIGINT) END AS elevation,
         CASE WHEN count(slope) = count(*) THEN CAST(round_even(avg(slope), 0) AS BIGINT) END AS slope,
         CASE WHEN count(roughness) = count(*) THEN CAST(round_even(avg(roughness), 0) AS BIGINT) END AS roughness,
         CASE WHEN count(exposure) = count(*) THEN CAST(round_even(avg(exposure), 0) AS BIGINT) END AS exposure,
         CASE WHEN count(area) = count(*) THEN CAST(round_even(avg(area), 0) AS BIGINT) END AS area,
         CASE WHEN count(relief) = count(*) THEN CAST(round_even(avg(relief), 0) AS BIGINT) END AS relief,
         CASE WHEN count(position) = count(*) THEN CAST(round_even(avg(position), 0) AS BIGINT) END AS position,
         CASE WHEN count(radiation) = count(*) THEN CAST(round_even(avg(radiation), 0) AS BIGINT) END AS radiation,
         CASE WHEN count(vh) = count(*) THEN CAST(round_even(avg(vh), 0) AS BIGINT) END AS vh,
         CASE WHEN count(vv) = count(*) THEN CAST(round_even(avg(vv), 0) AS BIGINT) END AS vv,
         CASE WHEN count(shortIR1_06) = count(*) THEN CAST(round_even(avg(shortIR1_06), 0) AS BIGINT) END AS shortIR1_06,
         CASE WHEN count(shortIR2_06) = count(*) THEN CAST(round_even(avg(shortIR2_06), 0) AS BIGINT) END AS shortIR2_06,
         CASE WHEN count(blue_06) = count(*) THEN CAST(round_even(avg(blue_06), 0) AS BIGINT) END AS blue_06,
         CASE WHEN count(green_06) = count(*) THEN CAST(round_even(avg(green_06), 0) AS BIGINT) END AS green_06,
         CASE WHEN count(red_06) = count(*) THEN CAST(round_even(avg(red_06), 0) AS BIGINT) END AS red_06,
         CASE WHEN count(redge1_06) = count(*) THEN CAST(round_even(avg(redge1_06), 0) AS BIGINT) END AS redge1_06,
         CASE WHEN count(redge2_06) = count(*) THEN CAST(round_even(avg(redge2_06), 0) AS BIGINT) END AS redge2_06,
         CASE WHEN count(redge3_06) = count(*) THEN CAST(round_even(avg(redge3_06), 0) AS BIGINT) END AS redge3_06,
         CASE WHEN count(nearIR_06) = count(*) THEN CAST(round_even(avg(nearIR_06), 0) AS BIGINT) END AS nearIR_06,
         CASE WHEN count(redge4_06) = count(*) THEN CAST(round_even(avg(redge4_06), 0) AS BIGINT) END AS redge4_06,
         CASE WHEN count(evi2_06) = count(*) THEN CAST(round_even(avg(evi2_06), 0) AS BIGINT) END AS evi2_06,
         CASE WHEN count(nbr_06) = count(*) THEN CAST(round_even(avg(nbr_06), 0) AS BIGINT) END AS nbr_06,
         CASE WHEN count(ndmi_06) = count(*) THEN CAST(round_even(avg(ndmi_06), 0) AS BIGINT) END AS ndmi_06,
         CASE WHEN count(ndsi_06) = count(*) THEN CAST(round_even(avg(ndsi_06), 0) AS BIGINT) END AS ndsi_06,
         CASE WHEN count(ndvi_06) = count(*) THEN CAST(round_even(avg(ndvi_06), 0) AS BIGINT) END AS ndvi_06,
         CASE WHEN count(ndwi_06) = count(*) THEN CAST(round_even(avg(ndwi_06), 0) AS BIGINT) END AS ndwi_06,
         CASE WHEN count(shortIR1_07) = count(*) THEN CAST(round_even(avg(shortIR1_07), 0) AS BIGINT) END AS shortIR1_07,
         CASE WHEN count(shortIR2_07) = count(*) THEN CAST(round_even(avg(shortIR2_07), 0) AS BIGINT) END AS shortIR2_07,
         CASE WHEN count(blue_07) = count(*) THEN CAST(round_even(avg(blue_07), 0) AS BIGINT) END AS blue_07,
         CASE WHEN count(green_07) = count(*) THEN CAST(round_even(avg(green_07), 0) AS BIGINT) END AS green_07,
         CASE WHEN count(red_07) = count(*) THEN CAST(round_even(avg(red_07), 0) AS BIGINT) END AS red_07,
         CASE WHEN count(redge1_07) = count(*) THEN CAST(round_even(avg(redge1_07), 0) AS BIGINT) END AS redge1_07,
         CASE WHEN count(redge2_07) = count(*) THEN CAST(round_even(avg(redge2_07), 0) AS BIGINT) END AS redge2_07,
         CASE WHEN count(redge3_07) = count(*) THEN CAST(round_even(avg(redge3_07), 0) AS BIGINT) END AS redge3_07,
         CASE WHEN count(nearIR_07) = count(*) THEN CAST(round_even(avg(nearIR_07), 0) AS BIGINT) END AS nearIR_07,
         CASE WHEN count(redge4_07) = count(*) THEN CAST(round_even(avg(redge4_07), 0) AS BIGINT) END AS redge4_07,
         CASE WHEN count(evi2_07) = count(*) THEN CAST(round_even(avg(evi2_07), 0) AS BIGINT) END AS evi2_07,
         CASE WHEN count(nbr_07) = count(*) THEN CAST(round_even(avg(nbr_07), 0) AS BIGINT) END AS nbr_07,
         CASE WHEN count(ndmi_07) = count(*) THEN CAST(round_even(avg(ndmi_07), 0) AS BIGINT) END AS ndmi_07,
         CASE WHEN count(ndsi_07) = count(*) THEN CAST(round_even(avg(ndsi_07), 0) AS BIGINT) END AS ndsi_07,
         CASE WHEN count(ndvi_07) = count(*) THEN CAST(round_even(avg(ndvi_07), 0) AS BIGINT) END AS ndvi_07,
         CASE WHEN count(ndwi_07) = count(*) THEN CAST(round_even(avg(ndwi_07), 0) AS BIGINT) END AS ndwi_07,
         CASE WHEN count(shortIR1_08) = count(*) THEN CAST(round_even(avg(shortIR1_08), 0) AS BIGINT) END AS shortIR1_08,
         CASE WHEN count(shortIR2_08) = count(*) THEN CAST(round_even(avg(shortIR2_08), 0) AS BIGINT) END AS shortIR2_08,
         CASE WHEN count(blue_08) = count(*) THEN CAST(round_even(avg(blue_08), 0) AS BIGINT) END AS blue_08,
         CASE WHEN count(green_08) = count(*) THEN CAST(round_even(avg(green_08), 0) AS BIGINT) END AS green_08,
         CASE WHEN count(red_08) = count(*) THEN CAST(round_even(avg(red_08), 0) AS BIGINT) END AS red_08,
         CASE WHEN count(redge1_08) = count(*) THEN CAST(round_even(avg(redge1_08), 0) AS BIGINT) END AS redge1_08,
         CASE WHEN count(redge2_08) = count(*) THEN CAST(round_even(avg(redge2_08), 0) AS BIGINT) END AS redge2_08,
         CASE WHEN count(redge3_08) = count(*) THEN CAST(round_even(avg(redge3_08), 0) AS BIGINT) END AS redge3_08,
         CASE WHEN count(nearIR_08) = count(*) THEN CAST(round_even(avg(nearIR_08), 0) AS BIGINT) END AS nearIR_08,
         CASE WHEN count(redge4_08) = count(*) THEN CAST(round_even(avg(redge4_08), 0) AS BIGINT) END AS redge4_08,
         CASE WHEN count(evi2_08) = count(*) THEN CAST(round_even(avg(evi2_08), 0) AS BIGINT) END AS evi2_08,
         CASE WHEN count(nbr_08) = count(*) THEN CAST(round_even(avg(nbr_08), 0) AS BIGINT) END AS nbr_08,
         CASE WHEN count(ndmi_08) = count(*) THEN CAST(round_even(avg(ndmi_08), 0) AS BIGINT) END AS ndmi_08,
         CASE WHEN count(ndsi_08) = count(*) THEN CAST(round_even(avg(ndsi_08), 0) AS BIGINT) END AS ndsi_08,
         CASE WHEN count(ndvi_08) = count(*) THEN CAST(round_even(avg(ndvi_08), 0) AS BIGINT) END AS ndvi_08,
         CASE WHEN count(ndwi_08) = count(*) THEN CAST(round_even(avg(ndwi_08), 0) AS BIGINT) END AS ndwi_08,
         CASE WHEN count(lstWarmth) = count(*) THEN CAST(round_even(avg(lstWarmth), 0) AS BIGINT) END AS lstWarmth,
         CASE WHEN count(precip) = count(*) THEN CAST(round_even(avg(precip), 0) AS BIGINT) END AS precip,
         CASE WHEN count(summerWarmth) = count(*) THEN CAST(round_even(avg(summerWarmth), 0) AS BIGINT) END AS summerWarmth,
         CASE WHEN count(januaryMin) = count(*) THEN CAST(round_even(avg(januaryMin), 0) AS BIGINT) END AS januaryMin,
         CASE WHEN count(fireYear) = count(*) THEN CAST(round_even(max(fireYear), 0) AS BIGINT) END AS fireYear,
         count(*) AS num_points
  FROM (SELECT * FROM sampled WHERE cell_size = 2) GROUP BY tile, site_code),
joined AS (
  SELECT s.site_code, s.project, s.latitude, s.longitude, s.datum, s.plot_dimensions, z.aspect, z.wetness, z.elevation, z.slope, z.roughness, z.exposure, z.area, z.relief, z.position, z.radiation, z.vh, z.vv, z.shortIR1_06, z.shortIR2_06, z.blue_06, z.green_06, z.red_06, z.redge1_06, z.redge2_06, z.redge3_06, z.nearIR_06, z.redge4_06, z.evi2_06, z.nbr_06, z.ndmi_06, z.ndsi_06, z.ndvi_06, z.ndwi_06, z.shortIR1_07, z.shortIR2_07, z.blue_07, z.green_07, z.red_07, z.redge1_07, z.redge2_07, z.redge3_07, z.nearIR_07, z.redge4_07, z.evi2_07, z.nbr_07, z.ndmi_07, z.ndsi_07, z.ndvi_07, z.ndwi_07, z.shortIR1_08, z.shortIR2_08, z.blue_08, z.green_08, z.red_08, z.redge1_08, z.redge2_08, z.redge3_08, z.nearIR_08, z.redge4_08, z.evi2_08, z.nbr_08, z.ndmi_08, z.ndsi_08, z.ndvi_08, z.ndwi_08, z.lstWarmth, z.precip, z.summerWarmth, z.januaryMin, z.fireYear, z.num_points
  FROM zonal z JOIN site_register s ON s.site_code = z.site_code),
mapped AS (
  SELECT s.site_code, s.project, s.latitude, s.longitude, s.datum, s.plot_dimensions, z.aspect, z.wetness, z.elevation, z.slope, z.roughness, z.exposure, z.area, z.relief, z.position, z.radiation, z.vh, z.vv, z.shortIR1_06, z.shortIR2_06, z.blue_06, z.green_06, z.red_06, z.redge1_06, z.redge2_06, z.redge3_06, z.nearIR_06, z.redge4_06, z.evi2_06, z.nbr_06, z.ndmi_06, z.ndsi_06, z.ndvi_06, z.ndwi_06, z.shortIR1_07, z.shortIR2_07, z.blue_07, z.green_07, z.red_07, z.redge1_07, z.redge2_07, z.redge3_07, z.nearIR_07, z.redge4_07, z.evi2_07, z.nbr_07, z.ndmi_07, z.ndsi_07, z.ndvi_07, z.ndwi_07, z.shortIR1_08, z.shortIR2_08, z.blue_08, z.green_08, z.red_08, z.redge1_08, z.redge2_08, z.redge3_08, z.nearIR_08, z.redge4_08, z.evi2_08, z.nbr_08, z.ndmi_08, z.ndsi_08, z.ndvi_08, z.ndwi_08, z.lstWarmth, z.precip, z.summerWarmth, z.januaryMin, z.fireYear, z.num_points
  FROM rollup z JOIN site_register s ON s.site_code = z.site_code
  UNION ALL
  SELECT * FROM joined WHERE site_code IS NOT NULL AND project IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND datum IS NOT NULL AND plot_dimensions IS NOT NULL AND aspect IS NOT NULL AND wetness IS NOT NULL AND elevation IS NOT NULL AND slope IS NOT NULL AND roughness IS NOT NULL AND exposure IS NOT NULL AND area IS NOT NULL AND relief IS NOT NULL AND position IS NOT NULL AND radiation IS NOT NULL AND vh IS NOT NULL AND vv IS NOT NULL AND shortIR1_06 IS NOT NULL AND shortIR2_06 IS NOT NULL AND blue_06 IS NOT NULL AND green_06 IS NOT NULL AND red_06 IS NOT NULL AND redge1_06 IS NOT NULL AND redge2_06 IS NOT NULL AND redge3_06 IS NOT NULL AND nearIR_06 IS NOT NULL AND redge4_06 IS NOT NULL AND evi2_06 IS NOT NULL AND nbr_06 IS NOT NULL AND ndmi_06 IS NOT NULL AND ndsi_06 IS NOT NULL AND ndvi_06 IS NOT NULL AND ndwi_06 IS NOT NULL AND shortIR1_07 IS NOT NULL AND shortIR2_07 IS NOT NULL AND blue_07 IS NOT NULL AND green_07 IS NOT NULL AND red_07 IS NOT NULL AND redge1_07 IS NOT NULL AND redge2_07 IS NOT NULL AND redge3_07 IS NOT NULL AND nearIR_07 IS NOT NULL AND redge4_07 IS NOT NULL AND evi2_07 IS NOT NULL AND nbr_07 IS NOT NULL AND ndmi_07 IS NOT NULL AND ndsi_07 IS NOT NULL AND ndvi_07 IS NOT NULL AND ndwi_07 IS NOT NULL AND shortIR1_08 IS NOT NULL AND shortIR2_08 IS NOT NULL AND blue_08 IS NOT NULL AND green_08 IS NOT NULL AND red_08 IS NOT NULL AND redge1_08 IS NOT NULL AND redge2_08 IS NOT NULL AND redge3_08 IS NOT NULL AND nearIR_08 IS NOT NULL AND redge4_08 IS NOT NULL AND evi2_08 IS NOT NULL AND nbr_08 IS NOT NULL AND ndmi_08 IS NOT NULL AND ndsi_08 IS NOT NULL AND ndvi_08 IS NOT NULL AND ndwi_08 IS NOT NULL AND lstWarmth IS NOT NULL AND precip IS NOT NULL AND summerWarmth IS NOT NULL AND januaryMin IS NOT NULL AND fireYear IS NOT NULL AND num_points IS NOT NULL),
observed AS (
SELECT * FROM (
WITH visits AS (
  SELECT plot, year,
         CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12 AND day IS NOT NULL THEN
              CASE WHEN day BETWEEN 1 AND day(last_day(make_date(year, month, 1)))
                   THEN make_date(year, month, day) END END AS visit_date,
         CASE WHEN topographic_position IN (1, 7, 8, 9) THEN 'flat'
              WHEN topographic_position IN (2, 3) THEN 'convex'
              WHEN topographic_position = 4 THEN 'no rounding'
              WHEN topographic_position IN (5, 6) THEN 'concave'
              ELSE '-999' END AS slope_shape,
         CASE WHEN plot BETWEEN 10 AND 99999
              THEN 'FIAINT_' || lpad(CAST(plot AS VARCHAR), 5, '0') ELSE 'none' END AS site_code
  FROM inventory_plot),
moisture AS (
  SELECT plot, CASE WHEN avg(score) < 15 THEN 'xeric' WHEN avg(score) < 25 THEN 'mesic'
                    ELSE 'hydric' END AS moisture_simple
  FROM (SELECT plot,
               CASE WHEN physiographic_class IN (11, 12, 13, 19) THEN 10
                    WHEN physiographic_class IN (21, 22, 23, 24, 25, 29) THEN 20
                    WHEN physiographic_class IN (31, 32, 33, 34, 35, 39) THEN 30 END AS score
        FROM inventory_condition
        WHERE condition IS NOT NULL AND physiographic_class IS NOT NULL)
  WHERE score IS NOT NULL GROUP BY plot),
soils AS (
  SELECT plot, avg(organic) AS depth_moss_duff, avg(frost) AS depth_restrictive_layer
  FROM (SELECT plot,
               (frost_depth_n + frost_depth_e + frost_depth_s + frost_depth_w) / 4.0 AS frost,
               coalesce((litter_moss_n + litter_moss_e + litter_moss_s + litter_moss_w) / 4.0, 0)
               + coalesce((litter_n + litter_e + litter_s + litter_w) / 4.0, 0)
               + coalesce(moss_depth, 0) + coalesce(dead_moss_depth, 0)
               + coalesce(coalesce(duff_depth, duff_thickness), 0) AS organic
        FROM inventory_soil_sample)
  GROUP BY plot HAVING count(frost) = count(*)),
ph AS (
  SELECT plot, avg(soil_ph) AS soil_ph_10 FROM inventory_soil_lab
  WHERE subplot IS NOT NULL AND soil_ph IS NOT NULL GROUP BY plot)
SELECT v.site_code, s.project, v.year, CAST(dayofyear(v.visit_date) AS INTEGER) AS day,
       s.latitude, s.longitude, s.datum, s.plot_dimensions, v.slope_shape,
       m.moisture_simple,
       coalesce(so.depth_moss_duff, -999.0) AS depth_moss_duff,
       coalesce(so.depth_restrictive_layer, -999.0) AS depth_restrictive_layer,
       CASE WHEN so.plot IS NULL THEN '-999' ELSE 'frost' END AS restrictive_type,
       coalesce(p.soil_ph_10, -999.0) AS soil_ph_10,
       -999.0 AS soil_ph_30, -999.0 AS water_ph, 1 AS homogenous
FROM visits v
JOIN site_register s ON s.site_code = v.site_code
LEFT JOIN moisture m ON m.plot = v.plot
LEFT JOIN soils so ON so.plot = v.plot
LEFT JOIN ph p ON p.plot = v.plot
WHERE v.site_code <> 'none'
) UNION ALL SELECT * FROM (
WITH voc AS (SELECT DISTINCT lookup, lookup_id, label FROM env_lookup)
SELECT e.site_code, pj.label AS project,
       CAST(year(e.env_observe_date) AS INTEGER) AS year,
       CAST(dayofyear(e.env_observe_date) AS INTEGER) AS day,
       s.latitude, s.longitude, s.datum, s.plot_dimensions,
       CASE WHEN m.label IN ('alluvial cone', 'alluvial fan', 'cirque', 'concave', 'depression', 'draw', 'floodplain basin', 'non-patterned drained thaw lake basin', 'saddle', 'slope concave') THEN 'concave'
            WHEN m.label IN ('alluvial flat', 'beach plain', 'beach terrace', 'bench', 'floodplain abandoned', 'floodplain terrace', 'hummocks', 'plane', 'polygonal', 'polygons flat-center', 'polygons high-center', 'polygons low-center', 'polygons low-center coalescent', 'polygons mixed', 'terrace', 'tidal flat', 'tussocks') THEN 'flat'
            WHEN m.label IN ('colluvial apron', 'convex', 'dunes', 'esker', 'gelifluction lobes', 'ice-cored mounds', 'mounds', 'mounds caused by trees', 'mounds caused by wildlife', 'peat mounds', 'pingo', 'slope convex', 'solifluction lobes') THEN 'convex'
            WHEN m.label = 'slope planar' THEN 'no rounding'
            ELSE '-999' END AS slope_shape,
       CASE WHEN w.label IN ('aquatic', 'brackish', 'hydric-aquatic', 'marine') THEN 'aquatic'
            WHEN w.label IN ('hydric', 'hygric', 'hygric-hydric') THEN 'hydric'
            WHEN w.label IN ('mesic', 'mesic-hygric', 'xeric-mesic') THEN 'mesic'
            WHEN w.label = 'xeric' THEN 'xeric'
            ELSE '-999' END AS moisture_simple,
       coalesce(e.depth_moss_duff, -999.0) AS depth_moss_duff,
       coalesce(e.depth_restrictive_layer, -999.0) AS depth_restrictive_layer,
       coalesce(r.label, '-999') AS restrictive_type,
       coalesce(e.soil_ph_10, -999.0) AS soil_ph_10,
       coalesce(e.soil_ph_30, -999.0) AS soil_ph_30,
       coalesce(e.water_ph, -999.0) AS water_ph,
       CAST(e.homogenous AS INTEGER) AS homogenous
FROM env_observation e
JOIN site_register s ON s.site_code = e.site_code
LEFT JOIN voc pj ON pj.lookup = 'project' AND pj.lookup_id = e.project_id
LEFT JOIN voc m ON m.lookup = 'macrotopography' AND m.lookup_id = e.macrotopography_id
LEFT JOIN voc w ON w.lookup = 'moisture' AND w.lookup_id = e.moisture_id
LEFT JOIN voc r ON r.lookup = 'restrictive_type' AND r.lookup_id = e.restrictive_type_id
)
),
codes AS (SELECT DISTINCT site_code FROM site_register)
SELECT 'observed' AS product, site_code FROM codes r
WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.site_code IS NOT DISTINCT FROM r.site_code)
UNION ALL
SELECT 'cover' AS product, site_code FROM codes r
WHERE NOT EXISTS (SELECT 1 FROM cover_observation o WHERE o.site_code IS NOT DISTINCT FROM r.site_code)
UNION ALL
SELECT 'mapped' AS product, site_code FROM codes r
WHERE NOT EXISTS (SELECT 1 FROM mapped o WHERE o.site_code IS NOT DISTINCT FROM r.site_code)
