SELECT row_id, production.umrez AS header_qty, production.umren AS operation_qty,
       CASE WHEN production IS NULL THEN 'No routing found' WHEN tool_cavity IS NULL THEN 'No Excel tool cavity'
            WHEN abs(header_qty - tool_cavity) < 0.001 THEN 'Match'
            ELSE printf('Header %s, Tool Cavity %g', coalesce(printf('%g', header_qty), 'blank'), tool_cavity)
       END AS check_header
FROM audited_requests
