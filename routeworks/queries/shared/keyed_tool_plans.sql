-- The current details with the cleaned names that requests compare with.
SELECT *, cleaned(matrix_name) AS material, cleaned(resource) AS machine, cleaned(route_name) AS route,
       cleaned(tool_plan) AS tool
FROM tool_plan_current
