SELECT l.matnr, l.werks, plnty, plnnr, plnal, h.ktext, h.statu, h.delkz, h.loekz, l.loekz AS link_loekz,
       if(l.dw_soft_delete_flag = 0 AND h.dw_soft_delete_flag = 0, 0, 1) AS dw_soft_delete_flag
FROM (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_material_routing') l
JOIN (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_routing_header') h USING (plnty, plnnr, plnal)
