SELECT DISTINCT material, routing_group, group_counter, plnkn, description,
       CASE WHEN center_live AND objty = 'A' THEN work_center ELSE '' END AS resource,
       vornr, steus, bmsch, meinh, umrez, umren, vgw01, vge01, vgw02, vge02, vgw03, vge03, usr04, usr05
FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.undeleted AND NOT flagged AND plnty = 'N' AND o.live AND o.undeleted
  AND material IN (SELECT material FROM plant_materials WHERE usable)
  AND (vornr = '0020' OR steus IN ('PP94', 'ZP04') OR resource LIKE 'YMHI%')
