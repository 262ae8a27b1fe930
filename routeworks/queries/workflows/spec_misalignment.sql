WITH on_route AS (
    SELECT route_name, workflow_id, workflow_name, steps FROM workflow_revision JOIN erp_route USING (erp_route_id)
    UNION ALL
    SELECT route_name, workflow_id, workflow_name, steps
    FROM workflow_revision w JOIN erp_route USING (erp_route_base_id)
    WHERE w.erp_route_id = repeat('0', 16)
)
SELECT DISTINCT matrix_id, detail_id, workflow_id, step_name, matrix_name, resource, tool_plan, spec, route_name,
       workflow_name
FROM tool_plan_listing JOIN (SELECT *, unnest(steps, recursive := true) FROM on_route) USING (route_name)
WHERE step_sequence = 3 AND spec IS NOT NULL AND step_name IS NOT NULL
  AND lower(trimmed(spec)) <> lower(trimmed(step_name))
