WITH outline AS (
    SELECT row_id, string_agg(step, ', ' ORDER BY phase) AS steps,
           string_agg(step || ': ' || p.skip_reason, '; ' ORDER BY phase) AS skips
    FROM request_steps JOIN planned_skips p USING (row_id, phase)
    GROUP BY row_id
), remarks AS (
    SELECT row_id, string_agg(warning, '; ' ORDER BY warning_no) AS warnings FROM plan_warnings GROUP BY row_id
)
SELECT row_id, coalesce(v.action, '') AS action, coalesce(v.material, '') AS material, coalesce(steps, '') AS steps,
       coalesce(if(blocked IS NULL AND existing_key IS NULL, layout, NULL), '') AS layout,
       coalesce(source_key, '') AS copy_from,
       coalesce(CASE v.action WHEN 'Add' THEN existing_key WHEN 'Delete' THEN i.target_key ELSE a.target_key END,
                own_key, '') AS target_routing,
       coalesce(skips, '') AS skips, coalesce(warnings, '') AS warnings, coalesce('input: ' || v.error, '') AS errors,
       coalesce(a.alt_boms, '') AS component_boms, coalesce(new_alt_boms, '') AS version_boms
FROM validate_requests v
LEFT JOIN valid_requests USING (row_id)
LEFT JOIN outline USING (row_id)
LEFT JOIN remarks USING (row_id)
LEFT JOIN assign_layouts USING (row_id)
LEFT JOIN routing_creations USING (row_id)
LEFT JOIN routing_inactivations i USING (row_id)
LEFT JOIN component_alt_boms a USING (row_id)
LEFT JOIN missing_versions USING (row_id)
