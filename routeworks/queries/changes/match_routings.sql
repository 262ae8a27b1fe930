WITH ranked AS (
    SELECT row_id, routing_key, flagged,
           row_number() OVER (PARTITION BY row_id
               ORDER BY flagged, counter_number DESC, routing_group, group_counter) AS place
    FROM valid_requests r JOIN catalog_profiles c USING (material)
    WHERE if(own_key IS NOT NULL, own_key = routing_key,
             list_contains(centers, resource) AND contains(description, tool) AND contains(description, sorting)
             AND trial = (resource ILIKE '%trial%'))
)
SELECT row_id, count(place) AS match_count, count(*) FILTER (WHERE NOT flagged) AS active_count,
       arg_min(routing_key, place) AS best_key, arg_min(flagged, place) AS best_flagged,
       CASE WHEN match_count = 0 THEN 'routing not found'
            WHEN active_count > 1 THEN active_count || ' routings match ('
                || string_agg(routing_key, ', ' ORDER BY place) FILTER (WHERE NOT flagged)
                || '), fill group / group counter' END AS problem
FROM valid_requests LEFT JOIN ranked USING (row_id)
GROUP BY row_id
