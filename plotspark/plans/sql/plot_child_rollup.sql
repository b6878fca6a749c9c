-- Every inventory visit with its plot-level terrain, moisture, soil and pH summaries.
WITH terrain AS (
  SELECT plot, avg(degrees(atan(slope_percent / 100.0))) AS slope_obs, avg(aspect) AS aspect_obs
  FROM inventory_subplot WHERE slope_percent IS NOT NULL AND aspect IS NOT NULL GROUP BY plot),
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
SELECT v.plot, v.year, t.slope_obs, t.aspect_obs, m.moisture_simple,
       so.depth_moss_duff, so.depth_restrictive_layer, p.soil_ph_10
FROM inventory_plot v
LEFT JOIN terrain t ON t.plot = v.plot
LEFT JOIN moisture m ON m.plot = v.plot
LEFT JOIN soils so ON so.plot = v.plot
LEFT JOIN ph p ON p.plot = v.plot
