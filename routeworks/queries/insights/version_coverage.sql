SELECT material, routing_group, group_counter, alt_bom,
       coalesce(string_agg(DISTINCT verid, ', ' ORDER BY verid), '') AS versions,
       CASE WHEN count(verid) = 0 THEN 'Missing' WHEN bool_and(locked) THEN 'Locked' ELSE 'Exists' END AS coverage
FROM routing_catalog
JOIN (SELECT DISTINCT material, alt_bom FROM active_bom_rows WHERE alt_bom IS NOT NULL) USING (material)
LEFT JOIN versions_by_routing USING (material, routing_group, group_counter, alt_bom)
WHERE NOT flagged AND NOT trial AND status = '4'
GROUP BY material, routing_group, group_counter, alt_bom
