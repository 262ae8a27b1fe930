WITH done AS (
    SELECT row_id, step, log_id, ltrim(cleaned(material), '0') AS material,
           nullif(cleaned(routing_group), '') || '/' || nullif(ltrim(cleaned(group_counter), '0'), '') AS routing_key,
           step LIKE '%Routing' AS on_routing, step LIKE 'Create%' AS creates
    FROM log_results
    WHERE step <> 'AllocateComponents'
    QUALIFY row_number() OVER (PARTITION BY row_id, step ORDER BY log_id DESC) = 1 AND status = 'Done'
), shown AS (
    SELECT material, routing_group || '/' || group_counter AS routing_key, true AS on_routing, true AS present
    FROM routing_catalog WHERE NOT flagged
    UNION
    SELECT material, routing_group || '/' || group_counter, false, true FROM versions_by_routing
)
SELECT row_id, step, log_id, material, routing_key,
       CASE WHEN routing_key IS NULL OR material = '' THEN 'No key'
            WHEN EXISTS (SELECT 1 FROM done later
                         WHERE later.material = d.material AND later.routing_key = d.routing_key
                           AND later.on_routing = d.on_routing AND later.creates <> d.creates
                           AND later.log_id > d.log_id) THEN 'Overtaken'
            WHEN creates = (present IS NOT NULL) THEN 'Confirmed'
            ELSE 'Not confirmed' END AS verdict
FROM done d LEFT JOIN shown USING (material, routing_key, on_routing)
