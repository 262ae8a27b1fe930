WITH names AS (
    SELECT DISTINCT * FROM feed_names WHERE hvr_is_deleted = 0
)
SELECT h.matrix_id, detail_id, matrix_name, description, notes, h.hvr_is_deleted AS matrix_is_deleted,
       t.tool_plan, s.spec, r.resource, ideal_cycle_time, prod_version, priority, b.route_name,
       hvr_change_time, d.hvr_is_deleted
FROM (SELECT DISTINCT * FROM feed_mes_headers WHERE source_table = 'raw_tpm_header') h
LEFT JOIN (SELECT DISTINCT * FROM feed_mes_details WHERE source_table = 'raw_tpm_detail') d USING (matrix_id)
LEFT JOIN names t ON t.source_table = 'raw_tool_plan' AND t.tool_plan_id = d.tool_plan_id
LEFT JOIN names s ON s.source_table = 'raw_spec' AND s.spec_id = d.spec_id
LEFT JOIN names r ON r.source_table = 'raw_resource' AND r.resource_id = d.resource_id
LEFT JOIN names b ON b.source_table = 'raw_erp_route_base' AND b.erp_route_base_id = d.erp_route_base_id
