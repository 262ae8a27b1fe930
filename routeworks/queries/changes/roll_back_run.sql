WITH done AS (
    SELECT log_id, row_id, step, ltrim(cleaned(material), '0') AS material, step LIKE 'Create%' AS adds,
           nullif(cleaned(routing_group), '') || '/' || nullif(ltrim(cleaned(group_counter), '0'), '') AS routing_key,
           CASE WHEN step IN ('CreateProductionVersion', 'DeleteProductionVersion')
                THEN regexp_extract_all(message, '[0-9A-Za-z]+ \(B[0-9]{1,18}(, locked)?\)') END AS labels
    FROM log_results
    QUALIFY row_number() OVER (PARTITION BY row_id, step ORDER BY log_id DESC) = 1 AND status = 'Done'
), named AS (
    SELECT log_id, row_id, step, material, routing_key, adds, regexp_extract(label, '[^ ]+') AS verid,
           regexp_extract(label, '\(B([0-9]+)', 1)::BIGINT AS alt_bom, bool_or(label LIKE '%, locked)') AS locked
    FROM (SELECT *, unnest(CASE WHEN len(labels) > 0 THEN labels ELSE [NULL] END) AS label FROM done)
    GROUP BY ALL
), changes AS (
    SELECT *, min(log_id) OVER subject AS first_line, max(log_id) OVER subject AS last_line,
           arg_max(adds, log_id) OVER subject AS last_adds
    FROM (SELECT *, CASE WHEN verid IS NULL AND step NOT IN ('CreateRouting', 'InactivateRouting')
                         THEN 'the log names no changed rows'
                         WHEN routing_key IS NULL OR material = '' THEN 'the log names no routing' END AS unclear
          FROM named)
    WINDOW subject AS (PARTITION BY material, routing_key, verid, alt_bom, unclear)
), stored AS (
    SELECT material, routing_group || '/' || group_counter AS routing_key, NULL AS verid, NULL AS alt_bom,
           bool_or(NOT flagged) AS present
    FROM routing_catalog GROUP BY 1, 2
    UNION
    SELECT material, CASE WHEN plnty = 'N' THEN trimmed(plnnr) || '/' || coalesce(nullif(counter, ''), '0') END,
           trimmed(verid), as_alternative(stlal), true
    FROM plant_versions
), wanted AS (
    SELECT c.*, CASE WHEN unclear IS NOT NULL THEN unclear
                     WHEN log_id > first_line THEN 'settled with line ' || first_line
                     WHEN adds <> last_adds THEN 'already undone by line ' || last_line
                     WHEN c.verid IS NULL AND present IS NULL THEN 'routing not in the replica'
                     WHEN adds <> coalesce(present, false) THEN 'the replica does not show the step' END AS reason
    FROM changes c LEFT JOIN stored s
      ON s.material = c.material AND s.routing_key = c.routing_key
     AND s.verid IS NOT DISTINCT FROM c.verid AND s.alt_bom IS NOT DISTINCT FROM c.alt_bom
), staying AS (
    SELECT * FROM (SELECT * FROM stored WHERE verid IS NOT NULL)
    ANTI JOIN (SELECT * FROM wanted WHERE reason IS NULL) USING (material, routing_key, verid, alt_bom)
), spared AS (
    SELECT * REPLACE (coalesce(reason, CASE WHEN step = 'CreateRouting' AND EXISTS (
        SELECT 1 FROM staying s WHERE s.material = w.material AND s.routing_key = w.routing_key
    ) THEN 'other versions use the routing' END) AS reason)
    FROM wanted w
), active_afterwards AS (
    SELECT material, routing_key FROM stored s
    WHERE verid IS NULL AND present <> EXISTS (
        SELECT 1 FROM spared p
        WHERE p.material = s.material AND p.routing_key = s.routing_key AND p.verid IS NULL AND p.reason IS NULL)
), placed AS (
    SELECT * REPLACE (coalesce(reason, CASE WHEN step = 'DeleteProductionVersion' AND NOT EXISTS (
        SELECT 1 FROM active_afterwards a WHERE a.material = p.material AND a.routing_key = p.routing_key
    ) THEN 'routing will not be active' END) AS reason)
    FROM spared p
), judged AS (
    SELECT *, coalesce(reason, CASE WHEN step = 'DeleteProductionVersion' AND (
        row_number() OVER (PARTITION BY material, verid, step, reason ORDER BY log_id, alt_bom) > 1
        OR EXISTS (SELECT 1 FROM staying s WHERE s.material = p.material AND s.verid = p.verid)
    ) THEN 'version number in use' END) AS skip_reason
    FROM placed p
)
SELECT log_id, row_id, step, material, routing_key, verid, alt_bom, locked,
       CASE WHEN skip_reason IS NULL THEN CASE step
           WHEN 'CreateRouting' THEN 'InactivateRouting' WHEN 'InactivateRouting' THEN 'ReactivateRouting'
           WHEN 'CreateProductionVersion' THEN 'DeleteProductionVersion' ELSE 'RestoreProductionVersion' END
       END AS undo, skip_reason
FROM judged
