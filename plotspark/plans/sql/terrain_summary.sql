-- Per plot: mean slope angle in degrees and arithmetic mean aspect of complete subplots.
SELECT plot,
       avg(degrees(atan(slope_percent / 100.0))) AS slope_obs,
       avg(aspect) AS aspect_obs,
       count(*) AS n_subplots
FROM inventory_subplot
WHERE slope_percent IS NOT NULL AND aspect IS NOT NULL
GROUP BY plot
