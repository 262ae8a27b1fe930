WITH typed AS (
    SELECT row_id, upper(dept) AS dept, material, resource, real_tool AS tool, real_sorting AS sorting, own_key,
           copy_key, nullif(trunc(tool_cavity), 0) AS cavity, resource ILIKE '%trial%' AS for_trial,
           material IN (SELECT material FROM plant_materials WHERE discontinued) AS is_discontinued,
           CASE upper(alt_bom) WHEN 'ALL BOM' THEN 'ALL BOM' WHEN '' THEN '1' ELSE bom_digits END AS choice,
           upper(dept) IN ('MD', 'AS', 'PLT', 'STP') AND '' NOT IN (material, resource) AND capacity IS NOT NULL
               AND (real_sorting = '' OR sorting_capacity IS NOT NULL) AND choice IS NOT NULL AS is_valid
    FROM request_cells
    WHERE upper(action) = 'CHANGE RESOURCE'
), met AS (
    SELECT *, {age: -counter_number, routing_group: routing_group, counter: group_counter} AS newest,
           NOT flagged AND if(own_key IS NULL, contains(description, tool), routing_key = own_key) AS is_old,
           list_contains(centers, resource) AND contains(description, tool) AND contains(description, sorting)
               AND trial = for_trial AS is_new,
           status = '4' AND NOT flagged AND trial = for_trial AS usable,
           (sorting_operation IS NOT NULL) = (sorting <> '') AS shaped,
           production_center IS NULL OR final_operation IS NULL
               OR (sorting_operation IS NOT NULL AND dept <> 'MD') AS misfit
    FROM typed JOIN catalog_profiles USING (material)
    WHERE is_valid
), searched AS (
    SELECT row_id, count(*) FILTER (WHERE is_old) AS candidates,
           if(candidates = 1, max(routing_key) FILTER (WHERE is_old), NULL) AS old_key,
           if(candidates = 1, max(production_center) FILTER (WHERE is_old), NULL) AS old_resource,
           first({key: routing_key, flagged: flagged} ORDER BY flagged, newest) FILTER (WHERE is_new) AS existing,
           first({key: routing_key, usable: usable, shaped: shaped}
                 ORDER BY misfit, list_contains(centers, resource) DESC,
                          coalesce(sorting_center = sorting, false) DESC, newest)
               FILTER (WHERE if(copy_key IS NULL, usable AND shaped, routing_key = copy_key)) AS source
    FROM met
    GROUP BY row_id
), planned AS (
    SELECT *, if(dept = 'MD' AND sorting <> '', 'MD_SORTING', dept) AS layout,
           CASE layout WHEN 'AS' THEN concat_ws(' - ', resource, material)
                       WHEN 'MD_SORTING' THEN concat_ws(' - ', resource, nullif(tool, ''), sorting)
                       ELSE concat_ws(' - ', resource, material, nullif(tool, '')) END AS text,
           if(for_trial, 'trial routing', 'normal (not TRIAL) routing') AS kind,
           if(sorting = '', 'without a YMHI sorting step', 'with a YMHI sorting step') AS shape,
           CASE WHEN is_discontinued THEN 'material status E3 (not active in this plant)'
                WHEN existing.flagged THEN 'routing inactive ' || existing.key || ', untick the deletion flag'
                WHEN existing.key IS NOT NULL THEN 'routing already exists ' || existing.key
                WHEN dept IN ('MD', 'STP') AND (tool = '' OR cavity IS NULL)
                    THEN 'missing ' || concat_ws(', ', if(tool = '', 'Tool', NULL), if(cavity IS NULL, 'Tool Cavity', NULL))
                        || ' for layout ' || layout
                WHEN length(text) > 40 THEN 'Routing description longer than 40: ''' || text || ''''
                WHEN source.key IS NULL AND copy_key IS NULL
                    THEN 'no ' || kind || ' of this material to copy from ' || shape || ' (status 4, not flagged)'
                WHEN source.key IS NULL THEN 'COPY_FROM ' || copy_key || ' not found'
                WHEN NOT source.usable THEN 'COPY_FROM ' || copy_key || ' must be a ' || kind || ', status 4, not flagged'
                WHEN NOT source.shaped THEN 'COPY_FROM ' || copy_key || ' must be a routing ' || shape END AS obstacle,
           CASE WHEN NOT is_valid THEN 'Invalid' WHEN coalesce(candidates, 0) = 0 THEN 'Not found'
                WHEN candidates > 1 THEN 'Ambiguous' WHEN old_resource = resource THEN 'Unchanged'
                WHEN obstacle IS NOT NULL THEN 'Blocked' END AS rejection
    FROM typed LEFT JOIN searched USING (row_id)
), settled AS (
    SELECT *, CASE WHEN rejection IS NOT NULL THEN rejection
                   WHEN min(text) OVER rivals <> max(text) OVER rivals THEN 'Conflict'
                   WHEN row_id < max(row_id) OVER rivals THEN 'Duplicate' ELSE 'Replace' END AS outcome
    FROM planned
    WINDOW rivals AS (PARTITION BY material, old_key, rejection)
), replaced AS (
    SELECT row_id, source.key AS source_key, text AS description,
           if(choice = 'ALL BOM',
              (SELECT coalesce(string_agg('B' || alt_bom, ', ' ORDER BY alt_bom), '')
               FROM (SELECT DISTINCT material, alt_bom FROM active_bom_rows) b WHERE b.material = s.material),
              'B' || choice) AS new_alt_boms,
           (SELECT count(*) FROM versions_by_routing v
            WHERE v.material = s.material AND v.routing_group || '/' || v.group_counter = old_key) AS deleted_versions
    FROM settled s
    WHERE outcome = 'Replace'
)
SELECT row_id, outcome, old_key, old_resource, if(outcome = 'Blocked', obstacle, NULL) AS skip_reason, source_key,
       description, new_alt_boms, deleted_versions
FROM settled LEFT JOIN replaced USING (row_id)
