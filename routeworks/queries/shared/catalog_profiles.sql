-- The catalog with each routing's key, roles and work centers.
SELECT *, routing_group || '/' || group_counter AS routing_key,
       if(regexp_full_match(group_counter, '[0-9]+'), group_counter::BIGINT, 0) AS counter_number
FROM routing_catalog
JOIN routing_roles USING (material, routing_group, group_counter)
JOIN (SELECT material, routing_group, group_counter, list(work_center) AS centers FROM routing_operations GROUP BY ALL)
USING (material, routing_group, group_counter)
