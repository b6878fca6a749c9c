-- Per plot: mean laboratory pH of lab rows with a subplot and a pH.
SELECT plot, avg(soil_ph) AS soil_ph_10
FROM inventory_soil_lab
WHERE subplot IS NOT NULL AND soil_ph IS NOT NULL
GROUP BY plot
