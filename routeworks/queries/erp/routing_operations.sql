SELECT DISTINCT material, routing_group, group_counter, description, trimmed(statu) AS status, flagged,
       plnkn, nullif(trimmed(vornr), '') AS number, steus, work_center, bmsch
FROM plant_headers h
LEFT JOIN center_operations o
  ON (o.plnty, o.plnnr, o.plnal) = (h.plnty, h.plnnr, h.plnal) AND o.live AND o.undeleted AND trimmed(vornr) <> ''
WHERE h.undeleted AND linked AND h.plnty = 'N'
