-- Site codes of survey and cover records unknown to the register.
SELECT 'environment' AS source, site_code, count(*) AS n_rows FROM env_observation
WHERE site_code IS NOT NULL AND site_code NOT IN (SELECT site_code FROM site_register WHERE site_code IS NOT NULL)
GROUP BY site_code
UNION ALL
SELECT 'cover' AS source, site_code, count(*) AS n_rows FROM cover_observation
WHERE site_code IS NOT NULL AND site_code NOT IN (SELECT site_code FROM site_register WHERE site_code IS NOT NULL)
GROUP BY site_code
