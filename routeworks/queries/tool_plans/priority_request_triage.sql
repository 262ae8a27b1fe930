WITH asked AS (
    SELECT row_id, material, resource, real_tool AS tool, round_even(priority, 0)::BIGINT AS priority FROM request_cells
)
SELECT *, CASE
    WHEN '' IN (material, resource) THEN 'Blank Material Resource'
    WHEN priority IS NULL THEN 'Missing Priority'
    WHEN count(DISTINCT priority) OVER same > 1 THEN 'Conflicting Priority'
    WHEN row_id < max(row_id) OVER same THEN 'Duplicate'
    WHEN EXISTS (SELECT 1 FROM keyed_tool_plans c
                 WHERE c.material = r.material AND c.machine = r.resource AND r.tool IN ('', c.tool)) THEN 'Accepted'
    ELSE 'Not Found' END AS outcome
FROM asked r
WINDOW same AS (PARTITION BY material, resource, tool, priority IS NULL)
