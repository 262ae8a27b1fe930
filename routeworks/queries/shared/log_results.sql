-- The distinct log lines that have a result.
SELECT DISTINCT * REPLACE (
    CASE upper(trimmed(status)) WHEN 'DONE' THEN 'Done' WHEN 'SKIPPED' THEN 'Skipped' ELSE 'Failed' END AS status)
FROM run_log l
WHERE trimmed(l.status) <> ''
