SELECT row_id, string_agg(resource, ', ' ORDER BY resource) AS work_centers,
       string_agg(tool_cavity, ', ' ORDER BY resource) AS cavities,
       if(count(*) > 1, 'Multiple (' || count(*) || ')', min(match_status)) AS match_status
FROM work_centers_expanded
GROUP BY row_id
