WITH keyed AS (
    SELECT row_id, string_agg(DISTINCT verid, ', ' ORDER BY verid) AS versions,
           string_agg(DISTINCT version_text, ' | ' ORDER BY version_text) AS version_texts, 'group' AS match_method
    FROM lookup_versions_by_group
    WHERE matched
    GROUP BY row_id
)
SELECT * FROM keyed
UNION ALL
SELECT row_id, versions, version_texts, if(match_count > 0, 'attributes', 'not found')
FROM lookup_versions_by_attributes ANTI JOIN keyed USING (row_id)
