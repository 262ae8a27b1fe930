WITH usable AS (
    SELECT * FROM priority_request_triage WHERE outcome IN ('Accepted', 'Not Found')
), updated AS (
    SELECT c.*, (SELECT arg_max(u.priority, u.tool) FROM usable u
                 WHERE u.material = c.material AND u.resource = c.machine AND u.tool IN ('', c.tool)) AS wanted
    FROM keyed_tool_plans c
    WHERE material IN (SELECT material FROM usable)
)
SELECT matrix_name, detail_id, tool_plan, spec, resource, ideal_cycle_time, route_name,
       u.priority AS old_priority, coalesce(wanted, u.priority) AS priority,
       coalesce(wanted, u.priority) IS DISTINCT FROM u.priority AS changed,
       if(wanted IS NULL, 'Existing', 'Priority Updated') AS row_type
FROM updated u
