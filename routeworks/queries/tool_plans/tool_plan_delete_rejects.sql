SELECT row_id, material, resource, 'Blank key' AS reason FROM request_cells WHERE '' IN (material, resource)
UNION ALL
SELECT min(row_id), material, resource, 'Not Found'
FROM request_cells r
WHERE '' NOT IN (material, resource)
  AND NOT EXISTS (SELECT 1 FROM keyed_tool_plans c WHERE c.material = r.material AND c.machine = r.resource)
GROUP BY material, resource
