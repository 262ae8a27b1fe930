SELECT DISTINCT material, routing_group, group_counter, work_center, flagged AS routing_flagged,
       NOT o.undeleted AS operation_deleted, material_status
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal) JOIN plant_materials USING (material)
WHERE linked AND plnty = 'N' AND o.live AND vornr = '0020' AND objid IS NOT NULL
