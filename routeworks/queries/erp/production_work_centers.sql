SELECT DISTINCT material, routing_group, group_counter, plnkn, description, work_center, umrez, umren
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.undeleted AND NOT flagged AND plnty = 'N' AND o.live AND o.undeleted AND vornr = '0020' AND work_center <> ''
