WITH asked AS (
    SELECT *, CASE WHEN routing_group <> '' AND group_counter <> '' THEN 'Group+Counter'
                   WHEN tool <> '' THEN 'Resource+Tool' ELSE 'Resource' END AS match_method
    FROM request_cells
), best AS (
    SELECT row_id, v.routing_group, v.group_counter, v.description
    FROM asked r JOIN operation_values v USING (material)
    WHERE if(match_method = 'Group+Counter',
             v.routing_group = r.routing_group AND ltrim(v.group_counter, '0') = ltrim(r.group_counter, '0'),
             r.resource <> '' AND v.resource = r.resource AND contains(v.description, r.tool))
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY v.group_counter, v.routing_group) = 1
)
SELECT row_id, match_method, coalesce(best.routing_group, '') AS routing_group,
       coalesce(best.group_counter, '') AS group_counter, coalesce(description, '') AS description
FROM asked LEFT JOIN best USING (row_id)
