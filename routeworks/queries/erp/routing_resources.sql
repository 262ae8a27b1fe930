SELECT DISTINCT material, routing_group, group_counter, plnty, description, flagged, work_center
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.undeleted AND linked AND o.undeleted AND work_center <> ''
