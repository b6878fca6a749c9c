-- Every survey environment record with the label of each vocabulary id.
WITH voc AS (SELECT DISTINCT lookup, lookup_id, label FROM env_lookup)
SELECT e.environment_id, e.site_code, e.env_observe_date,
       pj.label AS project, m.label AS macrotopography, w.label AS moisture,
       r.label AS restrictive_type, ph.label AS physiography, dr.label AS drainage,
       di.label AS disturbance
FROM env_observation e
LEFT JOIN voc pj ON pj.lookup = 'project' AND pj.lookup_id = e.project_id
LEFT JOIN voc m ON m.lookup = 'macrotopography' AND m.lookup_id = e.macrotopography_id
LEFT JOIN voc w ON w.lookup = 'moisture' AND w.lookup_id = e.moisture_id
LEFT JOIN voc r ON r.lookup = 'restrictive_type' AND r.lookup_id = e.restrictive_type_id
LEFT JOIN voc ph ON ph.lookup = 'physiography' AND ph.lookup_id = e.physiography_id
LEFT JOIN voc dr ON dr.lookup = 'drainage' AND dr.lookup_id = e.drainage_id
LEFT JOIN voc di ON di.lookup = 'disturbance' AND di.lookup_id = e.disturbance_id
