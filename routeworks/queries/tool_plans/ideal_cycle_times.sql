SELECT row_id,
       CASE WHEN ideal_cycle_time IS NOT NULL THEN 'Ideal cycle time'
           WHEN capacity_pcs IS NOT NULL THEN 'Capacity(Pcs/hr)'
            WHEN capacity IS NOT NULL THEN 'Capacity' ELSE '' END AS capacity_source,
       CASE WHEN upper(dept) = 'MD' THEN coalesce(nullif(r.efficiency, 0), f.efficiency, 1)
            WHEN upper(dept) = 'AS' THEN 1
            WHEN upper(dept) IN ('STP', 'PLT') AND real_tool <> '' THEN coalesce(f.efficiency, 1)
            WHEN upper(dept) IN ('STP', 'PLT') THEN coalesce(r.efficiency, 1) END AS final_efficiency,
       CASE WHEN upper(dept) = 'MD' THEN 1
            WHEN upper(dept) = 'AS' THEN coalesce(r.utilization, f.utilization, 1)
            WHEN upper(dept) IN ('STP', 'PLT') AND real_tool <> '' THEN coalesce(f.utilization, 1)
            WHEN upper(dept) IN ('STP', 'PLT') THEN coalesce(r.utilization, 1) END AS final_utilization,
       round_even(coalesce(
           ideal_cycle_time,
           coalesce(capacity_pcs, capacity * coalesce(tool_cavity, 1)) * final_efficiency * final_utilization
       ), 0) AS rate,
       if(group_counter IN ('', '1'), material, material || '-' || group_counter) AS route_name
FROM request_cells r LEFT JOIN efficiency_factors f ON f.work_center = r.resource
