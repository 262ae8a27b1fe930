WITH adds AS (
    SELECT *, if(resource ILIKE '%trial%', 'trial routing', 'normal (not TRIAL) routing') AS kind,
           if(sorting = '', 'without a YMHI sorting step', 'with a YMHI sorting step') AS shape
    FROM valid_requests
    WHERE action = 'Add'
), screened AS (
    SELECT *, status = '4' AND NOT flagged AND trial = (resource ILIKE '%trial%') AS usable,
           (sorting_operation IS NOT NULL) = (sorting <> '') AS shaped,
           production_center IS NOT NULL AND final_operation IS NOT NULL
               AND (sorting_operation IS NULL OR dept = 'MD') AS fitting
    FROM adds JOIN catalog_profiles USING (material)
), picked AS (
    SELECT row_id, routing_key, usable, shaped, fitting
    FROM screened
    WHERE if(copy_key IS NULL, usable AND shaped, routing_key = copy_key)
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY fitting DESC, list_contains(centers, resource) DESC, coalesce(sorting_center = sorting, false) DESC,
                 counter_number DESC, routing_group, group_counter) = 1
)
SELECT row_id, if(usable AND shaped, routing_key, NULL) AS source_key, if(usable AND shaped, fitting, NULL) AS fits,
       CASE WHEN usable AND shaped THEN NULL
            WHEN copy_key IS NULL
                THEN 'no ' || kind || ' of this material to copy from ' || shape || ' (status 4, not flagged)'
            WHEN routing_key IS NULL THEN 'COPY_FROM ' || copy_key || ' not found'
            WHEN NOT usable THEN 'COPY_FROM ' || copy_key || ' must be a ' || kind || ', status 4, not flagged'
            ELSE 'COPY_FROM ' || copy_key || ' must be a routing ' || shape END AS problem
FROM adds LEFT JOIN picked USING (row_id)
