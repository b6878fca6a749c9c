-- Per plot: mean organic depth and mean frost depth; a plot with any incomplete frost reading has no row.
WITH layers AS (
  SELECT plot,
         (frost_depth_n + frost_depth_e + frost_depth_s + frost_depth_w) / 4.0 AS frost,
         coalesce((litter_moss_n + litter_moss_e + litter_moss_s + litter_moss_w) / 4.0, 0)
         + coalesce((litter_n + litter_e + litter_s + litter_w) / 4.0, 0)
         + coalesce(moss_depth, 0) + coalesce(dead_moss_depth, 0)
         + coalesce(coalesce(duff_depth, duff_thickness), 0) AS organic
  FROM inventory_soil_sample)
SELECT plot, avg(organic) AS depth_moss_duff, avg(frost) AS depth_restrictive_layer
FROM layers
GROUP BY plot
HAVING count(frost) = count(*)
