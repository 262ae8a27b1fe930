WITH workflows AS (
    SELECT * FROM workflow_revision
    WHERE workflow_id = rev_of_rcd_id
    QUALIFY workflow_id = max(workflow_id) OVER (PARTITION BY workflow_name)
), routed AS (
    SELECT *, if(erp_route_id = repeat('0', 16),
                 (SELECT max(r.erp_route_id) FROM erp_route r
                  WHERE r.erp_route_base_id = w.erp_route_base_id AND r.erp_route_id = r.rev_of_rcd_id),
                 erp_route_id) AS route_id,
           if(len(steps) > 0, steps, [NULL]) AS entries
    FROM workflows w
), listed AS (
    SELECT *, unnest(entries) AS step, generate_subscripts(entries, 1) AS place FROM routed
)
SELECT workflow_name, (row_number() OVER ordered)::INTEGER AS step_position,
       split_part(workflow_name, '-', 1) AS material, w.revision, description,
       step.step_sequence AS step_sequence, step.step_name AS step_name, lead(step.step_name) OVER ordered AS next_step,
       step.route_step AS route_step, step.x_location AS x_location, step.y_location AS y_location,
       r.route_name, r.revision AS route_revision, r.status AS route_status
FROM listed w LEFT JOIN erp_route r ON r.erp_route_id = w.route_id
WINDOW ordered AS (PARTITION BY workflow_name ORDER BY step.step_sequence NULLS FIRST, place)
