WITH production AS (
    SELECT plnnr AS routing_group, as_counter(plnal) AS group_counter,
           bmsch * if(coalesce(umrez, 0) = 0, 1, umrez) AS full_rate,
           full_rate * if(coalesce(usr04, 0) = 0, 1, usr04) * if(coalesce(usr05, 0) = 0, 1, usr05) AS derated_rate
    FROM center_operations
    WHERE plnty = 'N' AND live AND undeleted AND trimmed(vornr) = '0020'
    QUALIFY row_number() OVER (PARTITION BY plnnr, plnal ORDER BY plnkn) = 1
)
SELECT matrix_id, detail_id, routing_key, ideal_cycle_time AS mes_rate, full_rate, derated_rate,
       CASE WHEN mes_rate + full_rate IS NULL THEN 'Unknown' WHEN mes_rate > full_rate + 1 THEN 'Too high'
            WHEN mes_rate < derated_rate - 1 THEN 'Too low' ELSE 'Plausible' END AS verdict
FROM tool_plan_current
JOIN catalog_profiles
  ON material = matrix_name AND production_center = resource
 AND if(group_counter = '1', material, material || '-' || group_counter) = route_name
JOIN production USING (routing_group, group_counter)
WHERE NOT flagged
QUALIFY row_number() OVER (PARTITION BY matrix_id, detail_id ORDER BY routing_group) = 1
