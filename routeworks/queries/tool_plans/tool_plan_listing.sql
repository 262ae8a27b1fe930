SELECT DISTINCT matrix_id, matrix_name, detail_id, resource, tool_plan, spec, ideal_cycle_time, prod_version,
       priority, route_name
FROM (SELECT DISTINCT matrix_id, matrix_name FROM tool_plan_matrix WHERE matrix_is_deleted = 0)
LEFT JOIN (SELECT * FROM tool_plan_matrix WHERE matrix_is_deleted = 0 AND detail_id IS NOT NULL AND hvr_is_deleted = 0)
USING (matrix_id, matrix_name)
