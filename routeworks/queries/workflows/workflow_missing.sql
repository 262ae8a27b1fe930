WITH targets AS (
    SELECT t.material, group_counter, target, counter_number AS counter, target_found, source_workflow
    FROM workflow_targets t JOIN request_cells USING (row_id) JOIN workflow_diff_summary USING (target)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY target)
)
SELECT 'Target' AS side, material, group_counter, target, 'Target workflow not found' AS reason
FROM targets WHERE NOT target_found
UNION ALL
SELECT 'Source', material, group_counter, target,
       if(material IN (SELECT material FROM group_counters ANTI JOIN targets USING (material, counter)),
          'No MES workflow found for any ERP routing group counter',
          'No ERP routing group counter found (plant 1901, PLNTY=N) after excluding target counters')
FROM targets WHERE source_workflow IS NULL
