WITH owned AS (
    SELECT *, split_part(workflow_name, '-', 1) AS owner FROM workflow_revision
), reached AS (
    SELECT owner, r.erp_route_id FROM owned w JOIN erp_route r USING (erp_route_id) WHERE erp_route_id <> repeat('0', 16)
    UNION
    SELECT owner, r.erp_route_id FROM owned w JOIN erp_route r USING (erp_route_base_id)
    WHERE w.erp_route_id = repeat('0', 16)
)
SELECT material,
       (SELECT count(*) FROM tool_plan_matrix WHERE cleaned(matrix_name) = material) AS matrix_rows,
       (SELECT count(*) FROM owned WHERE owner = material) AS workflow_rows,
       (SELECT count(*) FROM reached WHERE owner = material) AS route_rows,
       (SELECT count(*) FROM owned JOIN mfg_order USING (workflow_id) WHERE owner = material) AS order_rows
FROM (SELECT DISTINCT material FROM request_cells WHERE material <> '')
