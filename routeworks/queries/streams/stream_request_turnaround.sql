SELECT r.row_id, submitted_at, min(logged_at) AS first_logged_at,
       (epoch_us(first_logged_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds,
       count(DISTINCT log_id) AS attempts, attempts = 0 AS overdue
FROM change_requests r
LEFT JOIN run_log l ON l.row_id = r.row_id AND logged_at BETWEEN submitted_at AND submitted_at + INTERVAL 24 HOURS
GROUP BY r.row_id, submitted_at
