WITH lacking AS (
    SELECT r.*, upper(ltrim(trimmed(tool), '0')) AS tool_name
    FROM valid_requests r JOIN routing_creations USING (row_id)
    WHERE skip_reason LIKE 'no % of this material%'
), attached AS (
    SELECT routing_group, group_counter, list(nullif(upper(ltrim(trimmed(entry.matnr), '0')), '')) AS tool_names
    FROM (SELECT plnnr AS routing_group, as_counter(plnal) AS group_counter, unnest(tools) AS entry
          FROM center_operations WHERE live AND undeleted AND plnty = 'N' AND trimmed(vornr) <> '')
    WHERE trimmed(entry.loekz) = ''
    GROUP BY ALL
), scored AS (
    SELECT row_id, c.material AS source_material, routing_key AS source_key, counter_number, routing_group,
           group_counter,
           if(list_contains(tool_names, tool_name), 4, 0) + if(production_center = resource, 2, 0)
               + if(sorting_center = sorting, 1, 0) AS score,
           production_center IS NOT NULL AND final_operation IS NOT NULL
               AND (sorting_operation IS NULL OR dept = 'MD') AS fits
    FROM catalog_profiles c
    LEFT JOIN attached USING (routing_group, group_counter)
    JOIN lacking r ON c.material <> r.material AND trial = (resource ILIKE '%trial%')
                  AND (sorting_operation IS NOT NULL) = (sorting <> '')
    WHERE status = '4' AND NOT flagged
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY row_id
        ORDER BY score DESC, fits DESC, counter_number DESC, routing_group, group_counter, source_material) AS place
    FROM scored
    WHERE score >= 2
    QUALIFY place <= 3
)
SELECT row_id, coalesce(place, 0)::INTEGER AS rank, source_material, source_key, score, fits
FROM lacking LEFT JOIN ranked USING (row_id)
