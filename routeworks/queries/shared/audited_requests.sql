-- Every request with the first production, sorting and final operation of the routing that is audited.
WITH steps AS (
    SELECT row_id, list(v ORDER BY trimmed(v.vornr), v.plnkn) AS steps
    FROM audit_routing_match m
    JOIN request_cells r USING (row_id)
    JOIN operation_values v
      ON v.material = r.material AND v.routing_group = m.routing_group AND v.group_counter = m.group_counter
    GROUP BY row_id
)
SELECT r.*, steps IS NOT NULL AS matched,
       [s FOR s IN steps IF s.vornr = '0020'][1] AS production,
       [s FOR s IN steps IF contains(s.resource, 'YMHI')][1] AS sorter,
       [s FOR s IN steps IF s.steus = 'PP94'][1] AS finish,
       [s FOR s IN steps IF s.steus = 'ZP04'][1] AS trial_step
FROM request_cells r LEFT JOIN steps USING (row_id)
