-- Registered codes (NULL one value) that no cover record carries, NULL matching NULL.
SELECT DISTINCT r.site_code FROM site_register r
WHERE NOT EXISTS (SELECT 1 FROM cover_observation c WHERE c.site_code IS NOT DISTINCT FROM r.site_code)
