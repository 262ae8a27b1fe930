WITH screened AS (
    SELECT row_id, material, resource, real_tool AS tool, route_name, rate, coalesce(counter_number, 1) AS counter,
           CASE WHEN material = '' OR material NOT IN (SELECT cleaned(matrix_name) FROM tool_plan_current)
                    THEN 'Material not found in Tool Plan Matrix'
                WHEN upper(resource) IN ('C_RFE', 'C_RE', 'C_FE') THEN 'Excluded resource (C_RFE / C_RE / C_FE)'
                WHEN upper(dept) NOT IN ('MD', 'AS', 'STP', 'PLT') THEN 'Invalid Dept (not MD / AS / STP / PLT)'
                WHEN resource = '' THEN 'Blank Material or Resource'
                WHEN rate IS NULL THEN 'Missing Capacity / Ideal cycle time' END AS fault
    FROM request_cells JOIN ideal_cycle_times USING (row_id)
), ranked AS (
    SELECT *, CASE WHEN fault IS NULL THEN nullif(max(counter)
           OVER (PARTITION BY fault, material, resource, tool), counter)
              END AS kept_counter
    FROM screened
)
SELECT row_id, material, resource, tool, route_name, rate,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN kept_counter IS NOT NULL THEN 'Lower group counter duplicate (higher group counter kept)'
            WHEN count(DISTINCT rate) OVER same > 1
                THEN 'Conflicting cycle time for same Material / Resource / ERPRoute / Tool'
            WHEN row_id = max(row_id) OVER same THEN 'Accepted' ELSE 'Duplicate' END AS outcome,
       kept_counter
FROM ranked
WINDOW same AS (PARTITION BY fault, kept_counter, material, resource, tool, route_name)
