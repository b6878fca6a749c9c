-- Slope shape of each survey macrotopography label.
SELECT lookup_id, label,
       CASE WHEN label IN ('alluvial cone', 'alluvial fan', 'cirque', 'concave', 'depression', 'draw', 'floodplain basin', 'non-patterned drained thaw lake basin', 'saddle', 'slope concave') THEN 'concave'
            WHEN label IN ('alluvial flat', 'beach plain', 'beach terrace', 'bench', 'floodplain abandoned', 'floodplain terrace', 'hummocks', 'plane', 'polygonal', 'polygons flat-center', 'polygons high-center', 'polygons low-center', 'polygons low-center coalescent', 'polygons mixed', 'terrace', 'tidal flat', 'tussocks') THEN 'flat'
            WHEN label IN ('colluvial apron', 'convex', 'dunes', 'esker', 'gelifluction lobes', 'ice-cored mounds', 'mounds', 'mounds caused by trees', 'mounds caused by wildlife', 'peat mounds', 'pingo', 'slope convex', 'solifluction lobes') THEN 'convex'
            WHEN label = 'slope planar' THEN 'no rounding'
            ELSE '-999' END AS slope_shape
FROM env_lookup WHERE lookup = 'macrotopography'
