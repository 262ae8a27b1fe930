WITH captures AS (
    SELECT *, row_number() OVER (PARTITION BY matrix_id, resource, tool_plan, route_name
                                 ORDER BY hvr_change_time, detail_id) AS place,
           row_number() OVER (PARTITION BY matrix_id, resource, tool_plan, route_name, ideal_cycle_time
                              ORDER BY hvr_change_time, detail_id) AS place_at_rate
    FROM (SELECT DISTINCT * FROM tool_plan_matrix WHERE detail_id IS NOT NULL AND hvr_change_time IS NOT NULL)
)
SELECT matrix_id, resource, tool_plan, route_name, row_number() OVER series AS period_no, ideal_cycle_time,
       min(hvr_change_time) AS valid_from, lead(min(hvr_change_time)) OVER series AS valid_to, count(*) AS captures
FROM captures
GROUP BY matrix_id, resource, tool_plan, route_name, ideal_cycle_time, place - place_at_rate
WINDOW series AS (PARTITION BY matrix_id, resource, tool_plan, route_name ORDER BY min(place))
