-- The observed-environment table as it reads back from CSV: the same rows.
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
