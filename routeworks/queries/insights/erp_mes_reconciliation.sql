WITH erp AS (
    SELECT if(group_counter = '1', material, material || '-' || group_counter) AS name, flagged FROM routing_catalog
), names AS (
    SELECT name AS route_name FROM erp
    UNION SELECT workflow_name FROM workflow_steps
    UNION SELECT route_name FROM tool_plan_current WHERE route_name IS NOT NULL
), counted AS (
    SELECT route_name,
           (SELECT count(*) FROM erp WHERE name = n.route_name AND NOT flagged) AS active_routings,
           (SELECT count(*) FROM erp WHERE name = n.route_name AND flagged) AS flagged_routings,
           route_name IN (SELECT workflow_name FROM workflow_steps) AS has_workflow,
           (SELECT count(*) FROM tool_plan_current c WHERE c.route_name = n.route_name) AS tool_plans
    FROM names n
)
SELECT *, CASE WHEN active_routings > 0 AND has_workflow AND tool_plans > 0 THEN 'Aligned'
               WHEN active_routings > 0 AND tool_plans > 0 THEN 'No workflow'
               WHEN active_routings > 0 AND has_workflow THEN 'No tool plan'
               WHEN active_routings > 0 THEN 'Not in MES'
               WHEN has_workflow OR tool_plans > 0 THEN 'Stale in MES' ELSE 'Retired' END AS verdict
FROM counted
