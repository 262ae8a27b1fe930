WITH known AS (
    SELECT DISTINCT trimmed(arbpl) AS name FROM work_center WHERE dw_soft_delete_flag = 0 AND objty = 'A' AND name <> ''
), strangers AS (
    SELECT row_id, resource FROM request_cells WHERE resource <> '' AND resource NOT IN (SELECT name FROM known)
), nearest AS (
    SELECT resource, name, levenshtein(upper(resource), upper(name)) AS edits
    FROM (SELECT DISTINCT resource FROM strangers) JOIN known ON levenshtein(upper(resource), upper(name)) <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY resource)
)
SELECT row_id, resource, min(name) AS suggestion, min(edits)::INTEGER AS distance, count(name) AS equally_near
FROM strangers LEFT JOIN nearest USING (resource)
GROUP BY row_id, resource
