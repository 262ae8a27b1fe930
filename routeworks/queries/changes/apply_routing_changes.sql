WITH deletes AS (
    SELECT material, target_key AS routing_key, min(row_id) AS row_id
    FROM routing_inactivations
    WHERE skip_reason IS NULL
    GROUP BY ALL
), highest AS (
    SELECT plnnr AS routing_group, max(as_alternative(plnal)) AS counter FROM routing_header GROUP BY plnnr
)
SELECT material, routing_group, group_counter AS old_counter, row_id, group_counter, description,
       if(row_id IS NULL, status, '1') AS status, flagged OR row_id IS NOT NULL AS flagged,
       if(row_id IS NULL, 'Unchanged', 'Inactivated') AS change
FROM catalog_profiles LEFT JOIN deletes USING (material, routing_key)
UNION ALL
SELECT material, routing_group, NULL, row_id,
       (coalesce(counter, 0) + row_number() OVER (PARTITION BY routing_group ORDER BY row_id))::VARCHAR,
       description, '4', false, 'Created'
FROM routing_creations JOIN valid_requests USING (row_id) LEFT JOIN highest USING (routing_group)
WHERE skip_reason IS NULL
