-- The live version rows of the plant.
SELECT *, ltrim(matnr, '0') AS material, as_counter(alnal) AS counter, trimmed(text1) AS version_text
FROM production_version
WHERE werks = '1901' AND dw_soft_delete_flag = 0
