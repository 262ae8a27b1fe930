SELECT row_id, string_agg(DISTINCT verid, ', ' ORDER BY verid) AS versions,
       string_agg(DISTINCT version_text, ' | ' ORDER BY version_text) AS version_texts,
       count(DISTINCT verid) AS match_count
FROM change_requests
LEFT JOIN (
    SELECT row_id, verid, version_text
    FROM request_cells r JOIN version_uses v USING (material)
    WHERE material <> ''
      AND (resource = '' OR list_contains(resources, upper(resource)))
      AND (tool = '' OR list_contains(tools, upper(tool)))
      AND (lubricant = '' OR list_contains(tools, upper(lubricant)))
) USING (row_id)
GROUP BY row_id
