WITH aimed AS (
    SELECT r.*, best_key, alt_boms AS active,
           CASE WHEN blocked IS NOT NULL THEN blocked
                WHEN action <> 'Add' THEN coalesce(problem, if(best_flagged, 'routing inactive ' || best_key, NULL))
                WHEN existing_key IS NULL AND c.skip_reason IS NOT NULL THEN 'no routing to allocate components to'
           END AS no_target
    FROM request_steps
    JOIN valid_requests r USING (row_id)
    JOIN match_routings USING (row_id)
    LEFT JOIN routing_creations c USING (row_id)
    LEFT JOIN active_alt_boms USING (material)
    WHERE step = 'AllocateComponents'
)
SELECT row_id, if(no_target IS NULL, best_key, NULL) AS target_key,
       CASE WHEN no_target IS NOT NULL THEN no_target
            WHEN alt_bom = 'ALL BOM' THEN if(active IS NULL, 'no active alt BOM', NULL)
            WHEN NOT list_contains(string_split(coalesce(active, ''), ', '), alt_bom)
                THEN 'alt BOM ' || alt_bom
                    || ' not active (active: ' || coalesce(active, 'none') || ')' END AS skip_reason,
       CASE WHEN skip_reason IS NOT NULL THEN '' WHEN alt_bom = 'ALL BOM' THEN 'B' || replace(active, ', ', ', B')
            ELSE 'B' || alt_bom END AS alt_boms
FROM aimed
