SELECT workflow_name, step_position, step_sequence, step_name, count(*) OVER same AS sharing,
       row_number() OVER (same ORDER BY step_position) = 1 AS kept
FROM workflow_steps
WINDOW same AS (PARTITION BY workflow_name, step_sequence)
QUALIFY sharing > 1
