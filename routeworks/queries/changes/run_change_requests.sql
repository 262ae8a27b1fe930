WITH last_results AS (
    SELECT row_id, step, phase, arg_max(status, log_id) AS last_status
    FROM request_steps LEFT JOIN log_results USING (row_id, step)
    GROUP BY ALL
), resumed AS (
    SELECT r.*, nullif(m.routing_group, '') || '/' || nullif(ltrim(m.group_counter, '0'), '') AS run_key,
           row_id IN (SELECT row_id FROM last_results WHERE phase = 1 AND last_status IN ('Done', 'Skipped')) AS routed
    FROM valid_requests r JOIN merge_run_results m USING (row_id)
), hits AS (
    SELECT row_id, list(c ORDER BY flagged, counter_number DESC, routing_group, group_counter) AS ranked
    FROM resumed r JOIN catalog_profiles c USING (material)
    WHERE if(run_key IS NOT NULL OR routed, run_key = routing_key,
             list_contains(centers, resource) AND contains(description, tool) AND contains(description, sorting)
             AND trial = (resource ILIKE '%trial%'))
    GROUP BY row_id
), matched AS (
    SELECT r.*, ranked[1] AS best, [c.routing_key FOR c IN ranked IF NOT c.flagged] AS active_keys,
           l.description AS new_description, coalesce(l.problem, s.problem) AS creation_problem, alt_boms AS active
    FROM resumed r
    LEFT JOIN hits USING (row_id)
    LEFT JOIN assign_layouts l USING (row_id)
    LEFT JOIN select_copy_source s USING (row_id)
    LEFT JOIN active_alt_boms USING (material)
), aimed AS (
    SELECT *,
           CASE WHEN best IS NULL THEN 'routing not found'
                WHEN len(active_keys) > 1 THEN len(active_keys)
                    || ' routings match (' || array_to_string(active_keys, ', ')
                    || '), fill group / group counter' END AS problem,
           CASE WHEN action = 'Delete' THEN coalesce(if(problem IS NULL, best.routing_key, NULL), run_key)
                ELSE coalesce(best.routing_key,
                    if(routed AND length(new_description) <= 40, run_key, NULL)) END AS target,
           NOT routed AND best IS NULL AND creation_problem IS NULL AS planned,
           coalesce(best.description, new_description) AS description,
           string_split(if(alt_bom = 'ALL BOM', active, alt_bom), ', ') AS wanted
    FROM matched
), on_target AS (
    SELECT material, routing_group || '/' || group_counter AS target, string_agg(label, ', ' ORDER BY label) AS labels,
           list(alt_bom::VARCHAR) AS covered
    FROM versions_by_routing
    GROUP BY ALL
), needs AS (
    SELECT *, [n FOR n IN wanted IF NOT list_contains(coalesce(covered, []), n)] AS lacking,
           regexp_replace(description, '[\s\pZ]*-[\s\pZ]*' || regexp_escape(material), '') AS short
    FROM aimed LEFT JOIN on_target USING (material, target)
), reasons AS (
    SELECT row_id, step, phase, last_status, CASE
        WHEN last_status IN ('Done', 'Skipped') THEN NULL
        WHEN blocked IS NOT NULL THEN blocked
        WHEN step = 'CreateRouting' THEN CASE
            WHEN best.flagged THEN 'routing inactive ' || target || ', untick the deletion flag'
            WHEN best IS NOT NULL THEN 'routing already exists ' || target
            ELSE creation_problem END
        WHEN step = 'InactivateRouting' THEN coalesce(problem, if(best.flagged, 'already inactive ' || target, NULL))
        WHEN step = 'AllocateComponents' THEN CASE
            WHEN action <> 'Add' AND problem IS NOT NULL THEN problem
            WHEN action <> 'Add' AND best.flagged THEN 'routing inactive ' || target
            WHEN target IS NULL AND NOT planned THEN 'no routing to allocate components to'
            WHEN wanted IS NULL THEN 'no active alt BOM'
            WHEN NOT list_has_all(string_split(coalesce(active, ''), ', '), wanted)
                THEN 'alt BOM ' || alt_bom || ' not active (active: ' || coalesce(active, 'none') || ')' END
        WHEN step = 'CreateProductionVersion' THEN CASE
            WHEN wanted IS NULL THEN 'no active alt BOM'
            WHEN target IS NULL THEN if(planned, NULL, 'no routing to attach the version to')
            WHEN best.trial OR description ILIKE '%trial%' THEN 'trial routing ' || target || ', no production version'
            WHEN len(lacking) = 0 THEN 'versions exist: ' || labels
            ELSE 'Production version text longer than 40: '''
                || [trimmed(short) || ' B' || n FOR n IN lacking IF length(trimmed(short) || ' B' || n) > 40][1]
                    || '''' END
        WHEN target IS NULL THEN 'no routing (' || problem || ')'
        WHEN labels IS NULL THEN 'no production version on ' || target
    END AS skip_reason
    FROM last_results JOIN needs USING (row_id)
)
SELECT row_id, step, last_status,
       CASE WHEN last_status IN ('Done', 'Skipped') THEN 'Finished'
            WHEN skip_reason IS NOT NULL THEN 'Skipped'
            ELSE 'Pending' END AS state,
       skip_reason
FROM reasons
