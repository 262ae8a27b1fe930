WITH decided AS (
    SELECT row_id, source_key, description, coalesce(bom_number, first_bom, 1) AS alternative,
           if(blocked IS NULL, best_key, NULL) AS existing_key,
           CASE WHEN blocked IS NOT NULL THEN blocked
                WHEN best_flagged THEN 'routing inactive ' || best_key || ', untick the deletion flag'
                WHEN best_key IS NOT NULL THEN 'routing already exists ' || best_key
                ELSE coalesce(l.problem, s.problem) END AS skip_reason
    FROM valid_requests
    JOIN match_routings USING (row_id)
    JOIN assign_layouts l USING (row_id)
    JOIN select_copy_source s USING (row_id)
    LEFT JOIN active_alt_boms USING (material)
)
SELECT row_id, skip_reason, existing_key, source_key, split_part(source_key, '/', 1) AS routing_group, description,
       '4' AS status, alternative AS alt_bom
FROM decided WHERE skip_reason IS NULL
UNION ALL BY NAME
SELECT row_id, skip_reason, existing_key FROM decided WHERE skip_reason IS NOT NULL
