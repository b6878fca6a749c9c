-- Cover of each group by decades since the last fire, counted site by site.
WITH accepted AS (
  SELECT c.site_code, c.cover_percent,
         coalesce((SELECT max(t.name_accepted) FROM taxon t WHERE t.name_accepted = c.name_accepted),
                  (SELECT CASE WHEN count(DISTINCT t.name_accepted) = 1 THEN max(t.name_accepted) END
                   FROM taxon t WHERE lower(trim(t.name_accepted)) = lower(trim(c.name_accepted)))) AS taxon
  FROM cover_observation c),
taxa AS (
  SELECT site_code, taxon, sum(CASE WHEN isfinite(cover_percent) THEN cover_percent END) AS cover
  FROM accepted WHERE taxon IS NOT NULL GROUP BY site_code, taxon),
fires AS (SELECT site_code, max(fireYear) AS fire FROM ({mapped_environment}) GROUP BY site_code),
visits AS (SELECT site_code, max("year") AS visit FROM ({observed_environment}) GROUP BY site_code),
sites AS (
  SELECT f.site_code, CASE WHEN f.fire <> 0 THEN CAST((v.visit - f.fire) // 10 * 10 AS INTEGER) END AS years_since
  FROM fires f LEFT JOIN visits v ON v.site_code = f.site_code
  WHERE f.site_code IN (SELECT site_code FROM taxa) AND (f.fire = 0 OR v.visit >= f.fire)),
grown AS (
  SELECT s.site_code, s.years_since, coalesce(g.functional_group, '-') AS functional_group, sum(t.cover) AS cover
  FROM sites s JOIN taxa t ON t.site_code = s.site_code JOIN ({functional_groups}) g ON g.name_accepted = t.taxon
  WHERE t.cover > 0 GROUP BY ALL)
SELECT nullif(g.functional_group, '-') AS functional_group, s.years_since, count(DISTINCT s.site_code) AS n_sites,
       count(o.site_code) AS n_present, coalesce(sum(o.cover), 0) / count(DISTINCT s.site_code) AS mean_cover
FROM (SELECT DISTINCT functional_group FROM grown) g CROSS JOIN sites s
LEFT JOIN grown o ON o.site_code = s.site_code AND o.functional_group = g.functional_group
GROUP BY g.functional_group, s.years_since
