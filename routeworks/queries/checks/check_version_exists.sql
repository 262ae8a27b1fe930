WITH found AS (
    SELECT row_id, string_agg(label, ', ' ORDER BY label) AS labels
    FROM request_cells r
    JOIN versions_by_routing v
      ON v.material = nullif(r.material, '') AND v.routing_group || '/' || v.group_counter = r.own_key
    WHERE upper(r.alt_bom) = 'ALL BOM' OR v.alt_bom::VARCHAR = r.bom_digits
    GROUP BY row_id
)
SELECT row_id,
       CASE WHEN own_key IS NULL THEN 'No routing (group / group counter blank)'
            WHEN upper(alt_bom) = 'ALL BOM' THEN 'ALL BOM - not checked'
            WHEN bom_digits IS NULL THEN 'Invalid Alt Bom'
            WHEN labels IS NOT NULL THEN 'Exists' ELSE 'Missing' END AS pv_check,
       coalesce(labels, '') AS pv_found
FROM request_cells LEFT JOIN found USING (row_id)
