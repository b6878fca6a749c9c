-- Every sampling point against every edge at its height: on an edge, or an odd number of edges to its right.
WITH points AS ({sampling_points}),
edges AS (
  SELECT area_id, CAST(x AS DOUBLE) AS x1, CAST(y AS DOUBLE) AS y1,
         CAST(coalesce(lead(x) OVER ring_order, first_value(x) OVER ring_order) AS DOUBLE) AS x2,
         CAST(coalesce(lead(y) OVER ring_order, first_value(y) OVER ring_order) AS DOUBLE) AS y2
  FROM area_boundary WINDOW ring_order AS (PARTITION BY area_id, ring ORDER BY position)),
met AS (
  SELECT e.area_id, p.site_code, p.x, p.y, p.cell_size,
         (e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) AS side,
         p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AS level,
         (e.y1 > p.y) != (e.y2 > p.y) AS spans, e.y2 > e.y1 AS rises
  FROM points p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
SELECT area_id, site_code, x, y, cell_size FROM met
GROUP BY area_id, site_code, x, y, cell_size
HAVING bool_or(side = 0 AND level) OR count(*) FILTER (spans AND (side > 0) = rises) % 2 = 1
