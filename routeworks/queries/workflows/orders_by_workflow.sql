SELECT mfg_order_id, mfg_order_name, workflow_id, workflow_name, revision,
       coalesce(workflow_id = rev_of_rcd_id, false) AS is_current
FROM mfg_order JOIN workflow_revision USING (workflow_id)
WHERE workflow_name IN (SELECT target FROM workflow_targets)
