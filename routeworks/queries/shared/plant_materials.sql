-- The material rows of the plant, history included.
SELECT ltrim(matnr, '0') AS material, trimmed(mmsta) AS material_status,
       dw_soft_delete_flag = 0 AND trimmed(mmsta) = 'E3' AS discontinued,
       dw_soft_delete_flag = 0 AND trimmed(mmsta) <> 'E3' AND trimmed(lvorm) = '' AS usable
FROM material_plant
WHERE werks = '1901' AND ltrim(matnr, '0') <> ''
