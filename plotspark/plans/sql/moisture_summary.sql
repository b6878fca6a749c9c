-- Per plot: mean moisture score of scored conditions and the resulting class.
WITH scored AS (
  SELECT plot,
         CASE WHEN physiographic_class IN (11, 12, 13, 19) THEN 10
              WHEN physiographic_class IN (21, 22, 23, 24, 25, 29) THEN 20
              WHEN physiographic_class IN (31, 32, 33, 34, 35, 39) THEN 30 END AS score
  FROM inventory_condition
  WHERE condition IS NOT NULL AND physiographic_class IS NOT NULL)
SELECT plot, avg(score) AS moisture_score,
       CASE WHEN avg(score) < 15 THEN 'xeric' WHEN avg(score) < 25 THEN 'mesic' ELSE 'hydric' END
         AS moisture_simple
FROM scored WHERE score IS NOT NULL
GROUP BY plot
