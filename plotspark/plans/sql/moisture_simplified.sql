-- Simplified moisture class of each survey moisture regime label.
SELECT lookup_id, label,
       CASE WHEN label IN ('aquatic', 'brackish', 'hydric-aquatic', 'marine') THEN 'aquatic'
            WHEN label IN ('hydric', 'hygric', 'hygric-hydric') THEN 'hydric'
            WHEN label IN ('mesic', 'mesic-hygric', 'xeric-mesic') THEN 'mesic'
            WHEN label = 'xeric' THEN 'xeric'
            ELSE '-999' END AS moisture_simple
FROM env_lookup WHERE lookup = 'moisture'
