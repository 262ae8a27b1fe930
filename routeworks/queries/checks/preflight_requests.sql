SELECT row_id, material, skip, skip_reason, routing_group, group_counter, description, alt_bom_count
FROM check_routing_condition JOIN check_alt_bom_count USING (row_id)
