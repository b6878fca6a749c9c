-- Cover taxon names that equal no accepted name, with row and site counts.
SELECT name_accepted, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites
FROM cover_observation
WHERE name_accepted NOT IN (SELECT name_accepted FROM taxon)
GROUP BY name_accepted
