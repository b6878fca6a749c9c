-- Slope shape of each distinct topographic position code.
SELECT topographic_position,
       CASE WHEN topographic_position IN (1, 7, 8, 9) THEN 'flat'
            WHEN topographic_position IN (2, 3) THEN 'convex'
            WHEN topographic_position = 4 THEN 'no rounding'
            WHEN topographic_position IN (5, 6) THEN 'concave'
            ELSE '-999' END AS slope_shape,
       count(*) AS n_rows
FROM inventory_plot
GROUP BY topographic_position
