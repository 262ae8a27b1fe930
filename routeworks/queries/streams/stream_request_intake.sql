SELECT row_id, submitted_at, error, p.skip, p.routing_group, p.group_counter, p.alt_bom_count
FROM change_requests
JOIN validate_requests USING (row_id)
LEFT JOIN (SELECT * FROM preflight_requests SEMI JOIN valid_requests USING (row_id)) p USING (row_id)
