SELECT row_id, production.bmsch AS qty_0020, sorter.bmsch AS qty_sorting, finish.bmsch AS qty_final,
       CASE WHEN qty_0020 IS NULL THEN 'No routing found' WHEN capacity IS NULL THEN 'Missing capacity'
            WHEN abs(qty_0020 - capacity) < 0.001 THEN 'Match' ELSE 'Mismatch' END AS check_0020,
       CASE WHEN matched AND sorter IS NULL
                THEN if(sorting_capacity IS NULL, '', 'Sorting capacity given, no YMHI operation')
            WHEN qty_sorting IS NULL THEN 'No routing found' WHEN sorting_capacity IS NULL THEN 'Missing capacity'
            WHEN abs(qty_sorting - sorting_capacity) < 0.001 THEN 'Match' ELSE 'Mismatch' END AS check_sorting,
       CASE WHEN matched AND finish IS NULL
                THEN 'No final step PP94' || if(trial_step IS NULL, '', ' (ZP04 = trial routing)')
            WHEN qty_final IS NULL THEN 'No routing found'
            WHEN capacity IS NULL OR tool_cavity IS NULL THEN 'Missing capacity'
            WHEN abs(qty_final - capacity * tool_cavity) < 0.001 THEN 'Match' ELSE 'Mismatch' END AS check_final
FROM audited_requests
