WITH known AS (
    SELECT target, arg_max(name, workflow_id) FILTER (WHERE workflow_id = rev_of_rcd_id) AS current_revision,
           list_sort(list_distinct(list(name))) AS names
    FROM workflow_targets
    LEFT JOIN (SELECT *, upper(cleaned(revision)) AS name FROM workflow_revision) ON workflow_name = target
    WHERE outcome = 'Accepted'
    GROUP BY target
), tried AS (
    SELECT *, CASE current_revision WHEN 'A' THEN ['B', 'C', 'A'] WHEN 'B' THEN ['C', 'A', 'B']
                                    ELSE ['A', 'B', 'C'] END AS letters
    FROM known
)
SELECT target, current_revision, coalesce(list_aggregate(names, 'string_agg', ', '), '') AS stored_revisions,
       if(current_revision IS NULL, 'A', [l FOR l IN letters IF NOT list_contains(names, l)][1]) AS new_revision,
       CASE WHEN new_revision IS NULL THEN 'No free revision (A/B/C all used)' END AS reason
FROM tried
