WITH adds AS (
    SELECT c.*, material FROM routing_creations c JOIN valid_requests USING (row_id)
), deletes AS (
    SELECT * FROM routing_inactivations WHERE skip_reason IS NULL
), pairs AS (
    SELECT a.row_id, 'Same new routing' AS kind, b.row_id AS other
    FROM adds a JOIN adds b USING (material, description) WHERE a.row_id <> b.row_id
    UNION ALL
    SELECT a.row_id, 'Source inactivated', d.row_id FROM adds a JOIN deletes d USING (material)
           WHERE source_key = target_key
    UNION ALL
    SELECT a.row_id, 'Target inactivated', d.row_id FROM adds a JOIN deletes d USING (material)
           WHERE existing_key = target_key
)
SELECT row_id, kind, count(*) AS others, min(other) AS first_other FROM pairs GROUP BY ALL
