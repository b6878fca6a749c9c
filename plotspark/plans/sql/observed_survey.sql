-- Survey environment records in the 17-column observed-environment table.
WITH voc AS (SELECT DISTINCT lookup, lookup_id, label FROM env_lookup)
SELECT e.site_code, pj.label AS project,
       CAST(year(e.env_observe_date) AS INTEGER) AS year,
       CAST(dayofyear(e.env_observe_date) AS INTEGER) AS day,
       s.latitude, s.longitude, s.datum, s.plot_dimensions,
       CASE WHEN m.label IN ('alluvial cone', 'alluvial fan', 'cirque', 'concave', 'depression', 'draw', 'floodplain basin', 'non-patterned drained thaw lake basin', 'saddle', 'slope concave') THEN 'concave'
            WHEN m.label IN ('alluvial flat', 'beach plain', 'beach terrace', 'bench', 'floodplain abandoned', 'floodplain terrace', 'hummocks', 'plane', 'polygonal', 'polygons flat-center', 'polygons high-center', 'polygons low-center', 'polygons low-center coalescent', 'polygons mixed', 'terrace', 'tidal flat', 'tussocks') THEN 'flat'
            WHEN m.label IN ('colluvial apron', 'convex', 'dunes', 'esker', 'gelifluction lobes', 'ice-cored mounds', 'mounds', 'mounds caused by trees', 'mounds caused by wildlife', 'peat mounds', 'pingo', 'slope convex', 'solifluction lobes') THEN 'convex'
            WHEN m.label = 'slope planar' THEN 'no rounding'
            ELSE '-999' END AS slope_shape,
       CASE WHEN w.label IN ('aquatic', 'brackish', 'hydric-aquatic', 'marine') THEN 'aquatic'
            WHEN w.label IN ('hydric', 'hygric', 'hygric-hydric') THEN 'hydric'
            WHEN w.label IN ('mesic', 'mesic-hygric', 'xeric-mesic') THEN 'mesic'
            WHEN w.label = 'xeric' THEN 'xeric'
            ELSE '-999' END AS moisture_simple,
       coalesce(e.depth_moss_duff, -999.0) AS depth_moss_duff,
       coalesce(e.depth_restrictive_layer, -999.0) AS depth_restrictive_layer,
       coalesce(r.label, '-999') AS restrictive_type,
       coalesce(e.soil_ph_10, -999.0) AS soil_ph_10,
       coalesce(e.soil_ph_30, -999.0) AS soil_ph_30,
       coalesce(e.water_ph, -999.0) AS water_ph,
       CAST(e.homogenous AS INTEGER) AS homogenous
FROM env_observation e
JOIN site_register s ON s.site_code = e.site_code
LEFT JOIN voc pj ON pj.lookup = 'project' AND pj.lookup_id = e.project_id
LEFT JOIN voc m ON m.lookup = 'macrotopography' AND m.lookup_id = e.macrotopography_id
LEFT JOIN voc w ON w.lookup = 'moisture' AND w.lookup_id = e.moisture_id
LEFT JOIN voc r ON r.lookup = 'restrictive_type' AND r.lookup_id = e.restrictive_type_id
