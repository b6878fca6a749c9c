-- Footprint radius of each distinct plot size label.
SELECT plot_dimensions, CAST(CASE plot_dimensions
         WHEN '5×5' THEN 2 WHEN '6×6' THEN 3
         WHEN '5 radius' THEN 4 WHEN '8×10' THEN 4 WHEN '8×12' THEN 4 WHEN '8×8' THEN 4
         WHEN '10×10' THEN 5 WHEN '10×12' THEN 5 WHEN '12×12' THEN 6
         WHEN '15×15' THEN 7 WHEN '15×18' THEN 7 WHEN '8 radius' THEN 7
         WHEN '18×18' THEN 9 WHEN '10 radius' THEN 9 WHEN '20×20' THEN 10 WHEN '20×100' THEN 10
         WHEN '25×100' THEN 12 WHEN '15 radius' THEN 14 WHEN '30×30' THEN 15 WHEN '20 radius' THEN 19
         WHEN '23 radius' THEN 22 WHEN '50×50' THEN 25 WHEN '30 radius' THEN 29
         WHEN '34.7 radius' THEN 34 WHEN '804 radius' THEN 804 ELSE 0 END AS INTEGER) AS radius, count(*) AS n_rows
FROM site_register GROUP BY plot_dimensions
