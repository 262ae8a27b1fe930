-- Every step of every valid request with the reason, if any, for which planning skips it.
SELECT row_id, 1 AS phase, skip_reason FROM routing_creations
UNION SELECT row_id, 1, skip_reason FROM routing_inactivations
UNION SELECT row_id, 2, skip_reason FROM component_alt_boms
UNION SELECT row_id, 3, skip_reason FROM missing_versions
UNION SELECT row_id, 3, skip_reason FROM version_deletes
