-- Every request with its text cells cleaned and its numeric cells read as numbers.
WITH cells AS (
    SELECT row_id, submitted_at, remark, ltrim(cleaned(material), '0') AS material,
           cleaned(action) AS action, cleaned(dept) AS dept, cleaned(resource) AS resource,
           cleaned(tool) AS tool, cleaned(work_center_text) AS work_center_text, cleaned(sorting) AS sorting,
           cleaned(lubricant) AS lubricant, cleaned(alt_bom) AS alt_bom,
           cleaned(assign_components) AS assign_components,
           cleaned(routing_group) AS routing_group, cleaned(group_counter) AS group_counter,
           cleaned(copy_from_group) AS copy_from_group, cleaned(copy_from_gc) AS copy_from_gc,
           as_number(group_counter) AS counter_number, as_number(sorting_capacity) AS sorting_capacity,
           as_number(capacity) AS capacity, as_number(capacity_pcs) AS capacity_pcs,
           as_number(ideal_cycle_time) AS ideal_cycle_time, as_number(tool_cavity) AS tool_cavity,
           as_number(efficiency) AS efficiency, as_number(utilization) AS utilization,
           as_number(priority) AS priority
    FROM change_requests
)
SELECT *,
       if(upper(tool) IN ('0', '0.0', 'NULL', 'NONE', 'NAN'), '', tool) AS real_tool,
       if(upper(sorting) IN ('0', '0.0', 'NULL', 'NONE', 'NAN'), '', sorting) AS real_sorting,
       nullif(routing_group, '') || '/' || nullif(ltrim(group_counter, '0'), '') AS own_key,
       nullif(copy_from_group, '') || '/' || nullif(ltrim(copy_from_gc, '0'), '') AS copy_key,
       CASE WHEN regexp_full_match(alt_bom, '[Bb]?[0-9]+') THEN nullif(ltrim(alt_bom, 'Bb0'), '') END AS bom_digits
FROM cells
