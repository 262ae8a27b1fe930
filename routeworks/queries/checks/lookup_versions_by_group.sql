SELECT DISTINCT row_id, verid, version_text, verid IS NOT NULL AS matched
FROM request_cells r
LEFT JOIN plant_versions v
  ON own_key IS NOT NULL AND v.material = nullif(r.material, '')
 AND v.plnnr = r.routing_group AND v.counter = ltrim(r.group_counter, '0')
