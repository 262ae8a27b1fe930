SELECT matrix_id, matrix_name, detail_id, spec, resource, tool_plan, route_name, priority, ideal_cycle_time,
       prod_version
FROM (SELECT DISTINCT matrix_id, matrix_name FROM tool_plan_matrix WHERE matrix_is_deleted = 0)
LEFT JOIN (
    SELECT * FROM tool_plan_matrix
    WHERE matrix_is_deleted = 0 AND detail_id IS NOT NULL AND hvr_is_deleted = 0
    QUALIFY row_number() OVER (PARTITION BY matrix_id, matrix_name, spec, resource, tool_plan, route_name, priority
                               ORDER BY hvr_change_time DESC NULLS LAST, detail_id DESC) = 1
) USING (matrix_id, matrix_name)
