WITH needs AS (
    SELECT row_id, string_agg('B' || alt_bom, ', ' ORDER BY alt_bom) FILTER (WHERE NOT present) AS lacking,
           arg_min(version_text, alt_bom) FILTER (WHERE NOT present AND length(version_text) > 40) AS long_text
    FROM wanted_versions
    GROUP BY row_id
), labels AS (
    SELECT material, routing_group || '/' || group_counter AS existing_key, string_agg(label, ', '
           ORDER BY label) AS labels
    FROM versions_by_routing
    GROUP BY ALL
)
SELECT row_id,
       CASE WHEN blocked IS NOT NULL THEN blocked
            WHEN needs.row_id IS NULL THEN 'no active alt BOM'
            WHEN existing_key IS NULL THEN if(n.skip_reason IS NULL, NULL, 'no routing to attach the version to')
            WHEN trial THEN 'trial routing ' || existing_key || ', no production version'
            WHEN lacking IS NULL THEN 'versions exist: ' || labels.labels
            ELSE 'Production version text longer than 40: ''' || long_text || '''' END AS skip_reason,
       if(blocked IS NULL AND if(existing_key IS NULL, n.skip_reason IS NULL, NOT trial AND long_text IS NULL),
          coalesce(lacking, ''), '') AS new_alt_boms
FROM routing_creations n
JOIN valid_requests r USING (row_id)
LEFT JOIN needs USING (row_id)
LEFT JOIN labels USING (material, existing_key)
LEFT JOIN catalog_profiles c ON c.material = r.material AND c.routing_key = existing_key
