SELECT row_id, material,
       (SELECT count(DISTINCT verid) FROM plant_versions v WHERE v.material = nullif(r.material, '')) AS version_count
FROM request_cells r
