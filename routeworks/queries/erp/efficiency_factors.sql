SELECT cleaned(arbpl) AS work_center, as_number(efficiency) AS efficiency, as_number(utilization) AS utilization
FROM work_center w
WHERE factor_row IS NOT NULL AND cleaned(arbpl) <> ''
QUALIFY row_number() OVER (PARTITION BY cleaned(arbpl) ORDER BY factor_row DESC, objid DESC) = 1
