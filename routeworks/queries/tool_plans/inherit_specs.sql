SELECT matrix_name,
       coalesce(first(spec ORDER BY priority NULLS FIRST, spec)
           FILTER (WHERE spec <> '' AND NOT sorts), '') AS normal_spec,
       coalesce(first(spec ORDER BY priority NULLS FIRST, spec)
                FILTER (WHERE sorts AND spec NOT ILIKE '%production%'), '') AS sorting_spec
FROM (SELECT *, spec ILIKE '%sort%' OR spec ILIKE '%lubrication%' AS sorts FROM tool_plan_current)
GROUP BY matrix_name
