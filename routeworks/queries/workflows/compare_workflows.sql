WITH targets AS (
    SELECT target, t.material, counter_number AS counter
    FROM workflow_targets t JOIN request_cells USING (row_id)
    WHERE target IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target)
), sources AS (
    SELECT material, arg_max(name, counter) AS source_workflow
    FROM (SELECT *, if(counter = 1, material, material || '-' || counter) AS name
          FROM group_counters ANTI JOIN targets USING (material, counter))
    WHERE name IN (SELECT workflow_name FROM workflow_steps)
    GROUP BY material
), pairs AS (
    SELECT target, source_workflow FROM targets LEFT JOIN sources USING (material)
), steps AS (
    SELECT workflow_name, step_sequence, arg_min(cleaned(step_name), step_position) AS name
    FROM workflow_steps
    GROUP BY workflow_name, step_sequence
), aligned AS (
    SELECT coalesce(t.target, s.target) AS target, coalesce(t.step_sequence, s.step_sequence) AS step_sequence,
           t.name AS target_step, s.name AS source_step
    FROM (SELECT target, step_sequence, coalesce(name, '') AS name FROM pairs LEFT JOIN steps
        ON workflow_name = target) t
    FULL JOIN (SELECT target, step_sequence, name FROM pairs JOIN steps ON workflow_name = source_workflow) s
      ON t.target = s.target AND t.step_sequence IS NOT DISTINCT FROM s.step_sequence
)
SELECT target, step_sequence, source_workflow, target_step, source_step,
       CASE WHEN target_step IS NULL THEN 'Sequence only in source'
           WHEN source_step IS NULL THEN 'Sequence only in target'
            WHEN target_step = source_step THEN 'Matched' ELSE 'StepName mismatch' END AS status
FROM aligned JOIN pairs USING (target)
