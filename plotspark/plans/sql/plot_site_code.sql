-- Register site code of each distinct inventory plot number.
SELECT plot,
       CASE WHEN plot BETWEEN 10 AND 99999
            THEN 'FIAINT_' || lpad(CAST(plot AS VARCHAR), 5, '0')
            ELSE 'none' END AS site_code
FROM (SELECT DISTINCT plot FROM inventory_plot)
