WITH pairs AS (SELECT DISTINCT material, resource FROM request_cells WHERE material <> '' AND resource <> '')
SELECT matrix_name, detail_id, tool_plan, spec, resource, ideal_cycle_time, prod_version, priority, route_name,
       if(EXISTS (SELECT 1 FROM pairs p WHERE p.material = c.material AND p.resource = c.machine),
          'Deleted', 'Existing') AS row_type
FROM keyed_tool_plans c
WHERE material IN (SELECT material FROM pairs)
