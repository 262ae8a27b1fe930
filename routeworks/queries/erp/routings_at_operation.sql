SELECT material, routing_group, group_counter, ktext AS description, vornr, work_center
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.undeleted AND o.undeleted AND vornr = '0020' AND objid IS NOT NULL
