SELECT DISTINCT row_id, f.routing_group, f.group_counter, coalesce(routing_flagged, false) AS is_deleted,
       coalesce(material_status, '') AS material_status
FROM request_cells r
LEFT JOIN routing_delete_flags f ON f.material = r.material AND f.work_center = nullif(r.resource, '')
