WITH RECURSIVE copies AS (
    SELECT material, keys.made AS routing_key, arg_min(keys.source, log_id) AS source_key
    FROM (SELECT *, regexp_extract(message, '^([A-Za-z0-9]+/[A-Za-z0-9]+) copied from ([A-Za-z0-9]+/[A-Za-z0-9]+)',
                                   ['made', 'source']) AS keys
          FROM log_results WHERE step = 'CreateRouting' AND status = 'Done')
    WHERE keys.made <> ''
    GROUP BY ALL
), paths AS (
    SELECT material, routing_key, source_key AS reached, [routing_key] AS visited FROM copies
    UNION ALL
    SELECT p.material, p.routing_key, c.source_key, list_append(visited, reached)
    FROM paths p JOIN copies c ON c.material = p.material AND c.routing_key = p.reached
    WHERE NOT list_contains(visited, reached)
), roots AS (
    SELECT * FROM paths p
    WHERE NOT EXISTS (SELECT 1 FROM copies c WHERE c.material = p.material AND c.routing_key = p.reached)
)
SELECT material, routing_key, source_key, reached AS root_key, len(visited)::INTEGER AS depth
FROM copies LEFT JOIN roots USING (material, routing_key)
