SELECT workflow_name, execution, revision, status,
       if(execution = 'INSERT', source_workflow, workflow_name) AS copied_from, count(*) AS step_count
FROM add_workflows
JOIN workflow_targets ON target = workflow_name AND outcome = 'Accepted'
JOIN workflow_source_selection USING (material)
GROUP BY ALL
