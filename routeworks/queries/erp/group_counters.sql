SELECT DISTINCT material, counter_number::INTEGER AS counter
FROM plant_headers
WHERE undeleted AND linked AND plnty = 'N' AND regexp_full_match(group_counter, '[0-9]+')
  AND material IN (SELECT material FROM plant_materials WHERE usable)
