WITH accepted AS (
    SELECT t.material, counter_number AS counter
    FROM workflow_targets t JOIN request_cells USING (row_id)
    WHERE outcome = 'Accepted'
), candidates AS (
    SELECT *, max(counter) FILTER (WHERE name IN (SELECT workflow_name FROM workflow_steps))
              OVER (PARTITION BY material) AS chosen
    FROM (SELECT *, if(counter = 1, material, material || '-' || counter) AS name
          FROM group_counters ANTI JOIN accepted USING (material, counter))
)
SELECT material, max(chosen)::INTEGER AS source_counter, max(name) FILTER (WHERE counter = chosen) AS source_workflow,
       coalesce(string_agg(counter::VARCHAR, ', ' ORDER BY counter DESC), '') AS candidate_counters,
       coalesce(string_agg(counter::VARCHAR, ', ' ORDER BY counter DESC)
                FILTER (WHERE chosen IS NULL OR counter > chosen), '') AS skipped_counters,
       CASE WHEN count(counter) = 0
                THEN 'No ERP routing group counter found (plant 1901, PLNTY=N) after excluding target counters'
            WHEN max(chosen) IS NULL THEN 'No MES workflow found for any ERP routing group counter' END AS reason
FROM (SELECT DISTINCT material FROM accepted) LEFT JOIN candidates USING (material)
GROUP BY material
