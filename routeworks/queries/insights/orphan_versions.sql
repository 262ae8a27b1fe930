SELECT DISTINCT material, verid, routing_group, group_counter, alt_bom,
       CASE flagged WHEN true THEN 'Flagged' WHEN false THEN 'Active' ELSE 'Missing' END AS routing_state,
       stlnr IS NOT NULL AS bom_active
FROM versions_by_routing
LEFT JOIN routing_catalog USING (material, routing_group, group_counter)
LEFT JOIN active_bom_rows USING (material, alt_bom)
WHERE routing_state <> 'Active' OR NOT bom_active
