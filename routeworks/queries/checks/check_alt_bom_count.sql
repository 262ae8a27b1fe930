SELECT row_id, material,
       (SELECT count(DISTINCT stlal) FROM active_bom_rows b WHERE b.material = nullif(r.material, '')) AS alt_bom_count
FROM request_cells r
