WITH at_plant AS (
    SELECT * FROM request_cells
    WHERE material <> '' AND material IN (SELECT material FROM plant_headers WHERE linked AND plnty = 'N')
), best AS (
    SELECT r.row_id, h.flagged, h.routing_group, h.group_counter, h.description
    FROM at_plant r
    JOIN plant_headers h USING (material)
    JOIN center_operations o USING (plnty, plnnr, plnal)
    WHERE h.undeleted AND h.linked AND o.undeleted AND r.resource <> '' AND o.work_center = r.resource
      AND contains(coalesce(ktext, ''), r.tool) AND contains(coalesce(ktext, ''), r.work_center_text)
      AND contains(coalesce(ktext, ''), r.sorting)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY flagged, h.counter_number DESC, plnnr, plnal, plnty) = 1
)
SELECT row_id,
       CASE WHEN at_plant.row_id IS NULL THEN 2 WHEN flagged IS NULL THEN 0 WHEN flagged THEN 3 ELSE 1 END AS skip,
       CASE skip WHEN 0 THEN 'Safe to add' WHEN 1 THEN 'Routing already exists'
                 WHEN 2 THEN 'Material not at plant' ELSE 'Inactive' END AS skip_reason,
       coalesce(best.routing_group, '') AS routing_group, coalesce(best.group_counter, '') AS group_counter,
       coalesce(description, '') AS description
FROM change_requests LEFT JOIN at_plant USING (row_id) LEFT JOIN best USING (row_id)
