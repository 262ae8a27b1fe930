WITH issues AS (
    SELECT row_id, 'Skipped' AS result, outcome AS reason
    FROM workflow_targets
    WHERE outcome NOT IN ('Accepted', 'Duplicate')
    UNION ALL
    SELECT row_id, 'Skipped', coalesce(s.reason, n.reason)
    FROM workflow_targets JOIN workflow_source_selection s USING (material) JOIN workflow_next_revision n USING (target)
    WHERE outcome = 'Accepted' AND (source_workflow IS NULL OR new_revision IS NULL)
    UNION ALL
    SELECT row_id, 'Generated with warning', 'No active ERP routing for this group counter (plant 1901, PLNTY=N)'
    FROM workflow_targets
    WHERE outcome = 'Accepted' AND NOT in_erp
)
SELECT row_id, r.material, group_counter, target, resource, tool, result, reason
FROM issues JOIN request_cells r USING (row_id) JOIN workflow_targets USING (row_id)
