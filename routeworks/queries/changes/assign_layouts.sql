SELECT row_id, if(dept = 'MD' AND sorting <> '', 'MD_SORTING', dept) AS layout,
       CASE layout WHEN 'AS' THEN concat_ws(' - ', resource, material)
                   WHEN 'MD_SORTING' THEN concat_ws(' - ', resource, nullif(tool, ''), sorting)
                   ELSE concat_ws(' - ', resource, material, nullif(tool, '')) END AS description,
       CASE WHEN dept IN ('MD', 'STP') AND (tool = '' OR tool_cavity IS NULL)
                THEN 'missing ' || CASE WHEN tool <> '' THEN 'Tool Cavity'
                    WHEN tool_cavity IS NULL THEN 'Tool, Tool Cavity'
                                        ELSE 'Tool' END || ' for layout ' || layout
            WHEN length(description) > 40 THEN 'Routing description longer than 40: ''' || description || ''''
       END AS problem
FROM valid_requests
WHERE action = 'Add'
