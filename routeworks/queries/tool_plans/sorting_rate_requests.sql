SELECT *, CASE WHEN count(DISTINCT rate) OVER same > 1 THEN 'Conflicting Sorting/Lubricant cycle time'
               WHEN row_id = max(row_id) OVER same THEN 'Accepted' ELSE 'Duplicate' END AS outcome
FROM (
    SELECT row_id, material, real_sorting AS resource, round_even(sorting_capacity, 0) AS rate
    FROM request_cells
    WHERE real_sorting <> '' AND sorting_capacity IS NOT NULL AND material <> ''
      AND material IN (SELECT cleaned(matrix_name) FROM tool_plan_matrix WHERE matrix_is_deleted = 0)
)
WINDOW same AS (PARTITION BY material, resource)
