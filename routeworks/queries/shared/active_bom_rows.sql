SELECT DISTINCT *, ltrim(matnr, '0') AS material, as_alternative(stlal) AS alt_bom
FROM material_bom
WHERE werks = '1901' AND dw_soft_delete_flag = 0 AND stlan = '1' AND stlst = '01'
