WITH steps AS (
    SELECT material, routing_group, group_counter, routing_group || '/' || group_counter AS routing_key,
           number, plnkn, o.steus, o.bmsch, stored.umrez
    FROM routing_operations o
    JOIN (SELECT DISTINCT plnnr AS routing_group, as_counter(plnal) AS group_counter, plnkn, umrez
          FROM routing_operation WHERE plnty = 'N') stored USING (routing_group, group_counter, plnkn)
), production AS (
    FROM steps WHERE number = '0020' QUALIFY row_number() OVER (PARTITION BY material, routing_key ORDER BY plnkn) = 1
), roles AS (
    SELECT material, routing_key, 'production' AS role, plnkn, bmsch AS old_qty, 1::DOUBLE AS factor FROM production
    UNION ALL
    SELECT material, routing_key, 'final', s.plnkn, s.bmsch, coalesce(nullif(p.umrez, 0), 1)
    FROM steps s LEFT JOIN production p USING (material, routing_key)
    WHERE s.steus = 'PP94' AND (p.plnkn IS NULL OR s.number > '0020')
    QUALIFY row_number() OVER (PARTITION BY material, routing_key ORDER BY s.number DESC, s.plnkn DESC) = 1
), wishes AS (
    SELECT row_id, role, routing_key, plnkn, old_qty, capacity * factor AS new_qty
    FROM valid_requests r
    JOIN match_routings USING (row_id)
    JOIN roles ON roles.material = r.material AND routing_key = best_key
    WHERE action = 'Add' AND blocked IS NULL AND active_count = 1
)
SELECT *, CASE WHEN min(new_qty) OVER operation <> max(new_qty) OVER operation THEN 'Conflict'
               WHEN row_id < max(row_id) OVER operation THEN 'Duplicate'
               WHEN abs(old_qty - new_qty) < 0.001 THEN 'Unchanged'
               ELSE 'Update' END AS outcome
FROM wishes
WINDOW operation AS (PARTITION BY routing_key, plnkn)
