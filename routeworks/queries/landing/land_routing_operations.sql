WITH tools AS (
    SELECT plnnr, plnkn, m.matnr AS tool_matnr, loekz AS tool_loekz,
           row_number() OVER (PARTITION BY plnnr, plnkn ORDER BY item NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_operation_tool')
    JOIN (SELECT DISTINCT * FROM feed_names WHERE source_table = 'raw_tool_material') m USING (objty, objid)
)
SELECT plnnr, s.plnal, plnty, plnkn, coalesce(place, 0)::INTEGER AS tool_position,
       o.vornr, o.ltxa1, o.steus, o.arbid, o.bmsch, o.meinh, o.umrez, o.umren, o.vgw01, o.vge01, o.lar01,
       o.vgw02, o.vge02, o.lar02, o.vgw03, o.vge03, o.lar03, o.usr04, o.usr05, s.loekz,
       if(s.dw_soft_delete_flag = 0 AND o.dw_soft_delete_flag = 0, 0, 1) AS dw_soft_delete_flag, tool_matnr, tool_loekz
FROM (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_routing_sequence') s
JOIN (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_routing_operation') o USING (plnnr, plnty, plnkn)
LEFT JOIN tools USING (plnnr, plnkn)
