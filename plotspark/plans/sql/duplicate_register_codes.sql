-- Register codes with several rows and whether the copies disagree.
SELECT site_code, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM site_register d WHERE d.site_code = r.site_code)) AS n_versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM site_register d WHERE d.site_code = r.site_code)) > 1 AS conflicting
FROM site_register r
WHERE site_code IS NOT NULL
GROUP BY site_code
HAVING count(*) >= 2
