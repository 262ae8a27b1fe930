-- The exact counts that the sketches estimate.
SELECT werks, work_center, count(DISTINCT ltrim(matnr, '0')) AS materials
FROM routing_header h JOIN center_operations o USING (plnty, plnnr, plnal)
WHERE h.dw_soft_delete_flag = 0 AND trimmed(h.loekz) = '' AND trimmed(link_loekz) = '' AND delkz <> 'X' AND plnty = 'N'
  AND o.live AND o.undeleted AND work_center <> ''
GROUP BY GROUPING SETS ((werks, work_center), (work_center))
