SELECT DISTINCT ltrim(matnr, '0') AS material, trimmed(mmsta) AS status, trimmed(lvorm) <> '' AS marked_for_deletion
FROM material_plant
WHERE werks = '1901' AND dw_soft_delete_flag = 0
