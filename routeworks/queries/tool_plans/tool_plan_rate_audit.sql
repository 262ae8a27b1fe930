SELECT *, old_cycle_time IS DISTINCT FROM new_cycle_time AS changed
FROM (
    SELECT unnest(['machine', 'sorting']) AS kind, matrix_name, detail_id, ideal_cycle_time AS old_cycle_time,
           unnest([machine_rate, sorting_rate]) AS new_cycle_time
    FROM rated_tool_plans
)
WHERE new_cycle_time IS NOT NULL
