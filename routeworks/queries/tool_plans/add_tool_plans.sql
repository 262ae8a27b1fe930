WITH added AS (
    SELECT t.material, t.tool, t.resource, t.rate, trunc(r.priority)::BIGINT AS priority, t.route_name,
           'Add New TPM' AS row_type
    FROM tool_plan_triage t JOIN request_cells r USING (row_id)
    WHERE outcome = 'Accepted' AND NOT EXISTS (
        SELECT 1 FROM keyed_tool_plans c
        WHERE t.material = c.material AND t.resource = c.machine AND t.route_name = c.route AND t.tool IN ('', c.tool))
    UNION ALL
    SELECT material, '', resource, rate, NULL, '', 'Add New Sorting'
    FROM sorting_rate_requests s
    WHERE outcome = 'Accepted'
      AND NOT EXISTS (SELECT 1 FROM keyed_tool_plans c WHERE s.material = c.material AND s.resource = c.machine)
)
SELECT 'Update' AS execute, matrix_name, tool_plan, spec, resource,
       coalesce(sorting_rate, machine_rate, ideal_cycle_time) AS ideal_cycle_time, prod_version, priority, route_name,
       CASE WHEN sorting_rate IS NOT NULL THEN 'Updated Sorting Cycle Time'
            WHEN machine_rate IS NOT NULL THEN 'Updated TPM Cycle Time' ELSE 'Existing' END AS row_type
FROM rated_tool_plans
UNION ALL
SELECT 'Insert/Update', material, tool, if(resource ILIKE '%ymhi%', sorting_spec, normal_spec), resource,
       rate, '', priority, route_name, row_type
FROM added JOIN inherit_specs ON cleaned(matrix_name) = material
