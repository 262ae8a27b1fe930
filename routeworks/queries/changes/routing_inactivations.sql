SELECT row_id, material, if(coalesce(blocked, problem) IS NULL, best_key, NULL) AS target_key,
       coalesce(blocked, problem, if(best_flagged, 'already inactive ' || best_key, NULL)) AS skip_reason,
       if(skip_reason IS NULL, 'X', NULL) AS delkz, if(skip_reason IS NULL, '1', NULL) AS statu
FROM valid_requests JOIN match_routings USING (row_id)
WHERE action = 'Delete'
