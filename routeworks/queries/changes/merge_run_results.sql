WITH lines AS (
    SELECT *, status || if(trimmed(message) = '', '', ': ' || trimmed(message)) AS result,
           cleaned(routing_group) <> '' AND cleaned(group_counter) <> '' AS keyed
    FROM log_results
)
SELECT row_id,
       arg_max(result, log_id) FILTER (WHERE step IN ('CreateRouting', 'InactivateRouting')) AS result_routing,
       arg_max(result, log_id) FILTER (WHERE step = 'AllocateComponents') AS result_components,
       arg_max(result, log_id) FILTER (WHERE step IN ('CreateProductionVersion', 'DeleteProductionVersion'))
           AS result_version,
       coalesce(arg_max(cleaned(l.routing_group), log_id) FILTER (WHERE keyed), min(r.routing_group)) AS routing_group,
       coalesce(arg_max(cleaned(l.group_counter), log_id) FILTER (WHERE keyed), min(r.group_counter)) AS group_counter,
       count(log_id) AS attempts
FROM request_cells r LEFT JOIN lines l USING (row_id)
GROUP BY row_id
