SELECT row_id, match_method, routing_group, group_counter, check_0020, check_sorting, check_final, std_value_check,
       header_qty, operation_qty, check_header, rtg_efficiency, rtg_utilization, eff_check, util_check
FROM audit_routing_match
JOIN audit_capacity USING (row_id)
JOIN audit_standard_values USING (row_id)
JOIN audit_header_quantity USING (row_id)
JOIN audit_efficiency USING (row_id)
