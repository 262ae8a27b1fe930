WITH wanted AS (
    SELECT target, description AS new_description, source_workflow, new_revision
    FROM workflow_targets JOIN workflow_source_selection USING (material) JOIN workflow_next_revision USING (target)
    WHERE outcome = 'Accepted' AND source_workflow IS NOT NULL AND new_revision IS NOT NULL
), blocks AS (
    SELECT target, 'INSERT' AS execution, new_revision AS revision, new_description AS description,
           route_status AS status, target || ' (' || new_revision || ')' AS erp_route, s AS step
    FROM wanted JOIN workflow_steps s ON s.workflow_name = source_workflow
    UNION ALL
    SELECT target, 'UPDATE', cleaned(revision), cleaned(description), 2,
           concat(coalesce(nullif(cleaned(route_name), ''), target), ' (' || nullif(cleaned(revision), '') || ')'), s
    FROM wanted JOIN workflow_steps s ON s.workflow_name = target
)
SELECT target AS workflow_name, execution, step.step_position AS step_position, revision, description, status,
       erp_route, cleaned(step.step_name) AS step_name, step.x_location AS x_location, step.y_location AS y_location,
       cleaned(step.route_step) AS route_step, cleaned(step.next_step) AS to_spec,
       (cleaned(step.step_name) = 'End Spec')::INTEGER AS is_last_step
FROM blocks
