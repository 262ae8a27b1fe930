WITH steps AS (
    SELECT workflow_id, step_sequence, step_name, route_step, x_location, y_location, is_last_step,
           row_number() OVER (PARTITION BY workflow_id ORDER BY step_sequence NULLS FIRST, step_id NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM feed_mes_details WHERE source_table = 'raw_workflow_step')
    LEFT JOIN (SELECT DISTINCT * FROM feed_names WHERE source_table = 'raw_route_step') USING (route_step_id)
)
SELECT workflow_id, coalesce(place, 0)::INTEGER AS step_position, workflow_name, rev_of_rcd_id, revision, description,
       erp_route_id, w.erp_route_base_id, steps.* EXCLUDE (workflow_id, place)
FROM (SELECT DISTINCT * FROM feed_mes_headers WHERE source_table = 'raw_workflow') w
JOIN (SELECT DISTINCT * FROM feed_names WHERE source_table = 'raw_workflow_base') USING (workflow_base_id)
LEFT JOIN steps USING (workflow_id)
