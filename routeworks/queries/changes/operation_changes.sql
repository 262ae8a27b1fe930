WITH slots AS (
    SELECT r.*, layout, unnest(CASE
               WHEN layout IN ('AS', 'PLT') THEN [{slot: 1, role: 'production'}, {slot: 2, role: 'final'}]
               WHEN layout IN ('STP', 'MD')
                   THEN [{slot: 2, role: 'production'}, {slot: 3, role: 'tool'}, {slot: 4, role: 'final'}]
               ELSE [{slot: 2, role: 'production'}, {slot: 3, role: 'tool'}, {slot: 4, role: 'sorting'},
                     {slot: 5, role: 'final'}] END, recursive := true)
    FROM routing_creations JOIN valid_requests r USING (row_id) JOIN assign_layouts USING (row_id)
    WHERE skip_reason IS NULL
), placed AS (
    SELECT *, CASE role WHEN 'production' THEN resource WHEN 'tool' THEN tool WHEN 'sorting' THEN sorting END AS center,
           dept IN ('MD', 'STP') AND role IN ('production', 'tool') AS on_line,
           dept = 'MD' AND role = 'production' AS moulds
    FROM slots
)
SELECT row_id, slot, role, center AS work_center,
       CASE WHEN role = 'sorting' THEN sorting_capacity
            WHEN role = 'final' AND dept IN ('MD', 'STP') THEN capacity * tool_cavity ELSE capacity END AS base_qty,
       if(on_line, tool_cavity, NULL) AS cavity, if(on_line, efficiency, NULL) AS efficiency,
       if(on_line, utilization, NULL) AS utilization, if(moulds, 1, NULL)::DOUBLE AS setup,
       CASE WHEN moulds OR role = 'tool'
            THEN (SELECT w.description FROM work_center w WHERE trimmed(arbpl) = center
                ORDER BY objid LIMIT 1) END AS op_text
FROM placed
