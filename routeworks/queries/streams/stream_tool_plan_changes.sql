SELECT matrix_id, spec, resource, tool_plan, route_name, priority, detail_id, matrix_name, ideal_cycle_time,
       hvr_change_time
FROM tool_plan_matrix
WHERE detail_id IS NOT NULL AND hvr_is_deleted = 0 AND matrix_is_deleted = 0
QUALIFY row_number() OVER (PARTITION BY matrix_id, spec, resource, tool_plan, route_name, priority
                           ORDER BY hvr_change_time DESC NULLS LAST, detail_id DESC) = 1
