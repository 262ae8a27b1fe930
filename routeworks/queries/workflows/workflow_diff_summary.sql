SELECT target, source_workflow, target IN (SELECT workflow_name FROM workflow_steps) AS target_found,
       count(*) AS compared_rows, count(*) FILTER (WHERE status = 'Matched') AS matched_rows,
       count(*) FILTER (WHERE status <> 'Matched') AS mismatch_rows, bool_and(status = 'Matched') AS workflow_match
FROM compare_workflows
GROUP BY target, source_workflow
