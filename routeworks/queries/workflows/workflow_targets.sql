WITH named AS (
    SELECT *, if(counter_number = 1, material, material || '-' || group_counter) AS target,
           concat_ws('-', nullif(resource, ''), nullif(nullif(tool, '0'), ''), material) AS description
    FROM request_cells
    WHERE material <> '' AND group_counter <> ''
)
SELECT row_id, material, target, description,
       CASE WHEN count(DISTINCT [resource, tool, description]) OVER same > 1
                THEN 'Same target workflow with different Resource/Tool/Description in input'
            WHEN row_id = max(row_id) OVER same THEN 'Accepted' ELSE 'Duplicate' END AS outcome,
       EXISTS (SELECT 1 FROM group_counters c WHERE c.material = r.material AND c.counter = r.counter_number) AS in_erp
FROM named r
WINDOW same AS (PARTITION BY target)
UNION ALL BY NAME
SELECT row_id, 'Blank Material or group counter' AS outcome FROM request_cells WHERE '' IN (material, group_counter)
