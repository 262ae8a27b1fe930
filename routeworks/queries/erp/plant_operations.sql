SELECT material, routing_group, group_counter, plnty, ktext, statu, vornr, ltxa1, work_center, bmsch, meinh
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.undeleted AND NOT flagged AND o.undeleted
