-- Every operation row with its work center.
SELECT o.*, o.dw_soft_delete_flag = 0 AS live, trimmed(o.loekz) = '' AS undeleted,
       trimmed(w.arbpl) AS work_center, w.objid, w.objty, w.dw_soft_delete_flag = 0 AS center_live
FROM routing_operation o LEFT JOIN work_center w ON w.objid = o.arbid
