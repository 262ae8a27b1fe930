SELECT material, verid, routing_group || '/' || group_counter AS routing_key, alt_bom, version_text, locked,
       NULL::BIGINT AS row_id
FROM versions_by_routing ANTI JOIN version_deletes USING (material, verid)
UNION ALL
SELECT material, verid, target_key, alt_bom, version_text, false, row_id FROM version_inserts WHERE error IS NULL
