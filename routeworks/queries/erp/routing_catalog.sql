SELECT material, routing_group, group_counter, description, status, flagged,
       description ILIKE '%trial%' OR coalesce(bool_or(work_center ILIKE '%trial%'), false) AS trial,
       count(plnkn) AS operation_count,
       coalesce(string_agg(number || ':' || work_center, ', ' ORDER BY number, plnkn), '') AS operations,
       count(*) OVER (PARTITION BY material, routing_group) AS group_size
FROM routing_operations
GROUP BY material, routing_group, group_counter, description, status, flagged
