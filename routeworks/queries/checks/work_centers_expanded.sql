WITH machines AS (
    SELECT row_id, work_center, trunc(umrez)::BIGINT::VARCHAR AS cavity
    FROM request_cells r JOIN plant_headers h USING (material) JOIN center_operations o USING (plnty, plnnr, plnal)
    WHERE material <> '' AND h.undeleted AND NOT flagged AND plnty = 'N'
      AND o.live AND o.undeleted AND vornr = '0020' AND work_center <> ''
      AND (tool = '' OR (contains(ktext, tool) AND work_center <> tool))
    QUALIFY row_number() OVER (PARTITION BY row_id, work_center ORDER BY plnnr, plnal, plnkn) = 1
)
SELECT row_id, coalesce(work_center, '') AS resource, coalesce(cavity, '') AS tool_cavity,
       if(work_center IS NULL, 'No routing found', 'Found') AS match_status
FROM change_requests LEFT JOIN machines USING (row_id)
