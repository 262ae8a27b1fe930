SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, step,
       count(*) FILTER (WHERE status = 'Done') AS done, count(*) FILTER (WHERE status = 'Skipped') AS skipped,
       count(*) FILTER (WHERE status = 'Failed') AS failed, failed / count(*) AS failure_rate
FROM log_results
GROUP BY hour_start, step
