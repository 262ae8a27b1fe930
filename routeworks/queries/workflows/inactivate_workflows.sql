WITH named AS (
    SELECT if(group_counter = '1', c.material, c.material || '-' || group_counter) AS workflow_name, flagged, row_id
    FROM catalog_profiles c
    LEFT JOIN routing_inactivations i ON i.material = c.material AND i.target_key = c.routing_key
), verdicts AS (
    SELECT workflow_name, min(row_id) AS row_id,
           CASE WHEN workflow_name NOT IN (SELECT workflow_name FROM workflow_steps) THEN 'Not found'
                WHEN bool_or(row_id IS NULL AND NOT flagged) THEN 'Still needed' ELSE 'Inactivate' END AS outcome
    FROM named
    GROUP BY workflow_name
    HAVING count(row_id) > 0
), blocks AS (
    SELECT workflow_name, 'Inactivate' AS outcome, step_position, cleaned(s.revision) AS revision,
           cleaned(s.description) AS description, 2 AS status,
           concat(coalesce(nullif(cleaned(route_name), ''), workflow_name),
                  ' (' || nullif(cleaned(s.revision), '') || ')') AS erp_route,
           cleaned(s.step_name) AS step_name, x_location, y_location, cleaned(s.route_step) AS route_step,
           cleaned(next_step) AS to_spec, (cleaned(s.step_name) = 'End Spec')::INTEGER AS is_last_step
    FROM workflow_steps s
)
SELECT workflow_name, step_position, row_id, outcome, revision, description, status, erp_route, step_name,
       x_location, y_location, route_step, to_spec, is_last_step
FROM verdicts LEFT JOIN blocks USING (workflow_name, outcome)
