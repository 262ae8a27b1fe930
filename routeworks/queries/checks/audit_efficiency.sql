SELECT row_id, production.usr04 AS rtg_efficiency, production.usr05 AS rtg_utilization,
       CASE WHEN rtg_efficiency IS NULL THEN 'No routing found' WHEN efficiency IS NULL THEN 'No Excel efficiency'
            WHEN abs(rtg_efficiency - efficiency) < 0.001 THEN 'Match' ELSE 'Mismatch' END AS eff_check,
       CASE WHEN rtg_utilization IS NULL THEN 'No routing found' WHEN utilization IS NULL THEN 'No Excel utilization'
            WHEN abs(rtg_utilization - utilization) < 0.001 THEN 'Match' ELSE 'Mismatch' END AS util_check
FROM audited_requests
