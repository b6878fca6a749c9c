-- Accepted lichens, mosses and liverworts below genus rank with their genus and family.
SELECT t.name_accepted, h.genus_accepted, h.family, h.category_id, t.level_id
FROM taxon t JOIN taxon_hierarchy h ON h.hierarchy_id = t.hierarchy_id
WHERE h.category_id IN (6, 7, 10) AND t.level_id IS NOT NULL AND t.level_id <> 6
