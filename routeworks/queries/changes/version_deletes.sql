WITH aimed AS (
    SELECT row_id, r.material, coalesce(target_key, own_key) AS target_key, blocked, skip_reason AS reason
    FROM routing_inactivations JOIN valid_requests r USING (row_id)
)
SELECT row_id, a.material, target_key, verid, alt_bom, version_text,
       CASE WHEN blocked IS NOT NULL THEN blocked WHEN target_key IS NULL THEN 'no routing (' || reason || ')'
            WHEN verid IS NULL THEN 'no production version on ' || target_key END AS skip_reason
FROM aimed a
LEFT JOIN versions_by_routing v
  ON v.material = a.material AND v.routing_group || '/' || v.group_counter = if(blocked IS NULL, target_key, NULL)
