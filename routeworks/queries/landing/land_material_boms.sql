WITH items AS (
    SELECT *, row_number() OVER (PARTITION BY stlnr, stlal ORDER BY item NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_bom_component')
)
SELECT l.matnr, l.werks, stlnr, stlal, l.stlan, coalesce(place, 0)::INTEGER AS list_position, h.stlst,
       if(l.dw_soft_delete_flag = 0 AND h.dw_soft_delete_flag = 0, 0, 1) AS dw_soft_delete_flag,
       i.item, i.idnrk, i.description, i.vornr
FROM (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_material_bom') l
JOIN (SELECT DISTINCT * FROM feed_erp WHERE source_table = 'raw_bom_header') h USING (stlnr, stlal)
LEFT JOIN items i USING (stlnr, stlal)
