SELECT outcome AS skip_reason, row_id, route_name, rate, kept_counter
FROM (SELECT * FROM tool_plan_triage UNION ALL BY NAME SELECT * FROM sorting_rate_requests)
WHERE outcome NOT IN ('Accepted', 'Duplicate')
