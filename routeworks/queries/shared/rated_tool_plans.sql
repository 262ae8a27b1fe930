-- The current details of the requested materials with the rates that accepted requests give them.
SELECT c.*,
       (SELECT arg_max(t.rate, t.tool) FROM tool_plan_triage t
        WHERE outcome = 'Accepted' AND t.material = c.material AND t.resource = c.machine
          AND t.route_name = c.route AND t.tool IN ('', c.tool)) AS machine_rate,
       (SELECT s.rate FROM sorting_rate_requests s
        WHERE outcome = 'Accepted' AND s.material = c.material AND s.resource = c.machine) AS sorting_rate
FROM keyed_tool_plans c
WHERE material IN (SELECT material FROM request_cells WHERE material <> '')
