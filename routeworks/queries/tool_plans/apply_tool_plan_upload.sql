SELECT matrix_name, tool_plan, spec, resource, ideal_cycle_time, prod_version, priority, route_name, false AS replaced
FROM keyed_tool_plans
WHERE detail_id IS NOT NULL AND matrix_name NOT IN (SELECT matrix_name FROM add_tool_plans)
UNION ALL (
    SELECT matrix_name, tool_plan, spec, resource, ideal_cycle_time, prod_version, priority, route_name, true
    FROM add_tool_plans
    EXCEPT ALL
    SELECT matrix_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM keyed_tool_plans WHERE detail_id IS NULL
)
