SELECT ['resource', 'control_key', NULL, 'plant'][grouping(control_key, resource) + 1] AS level, control_key, resource,
       count(*) AS operations,
       count(*) FILTER (WHERE coalesce(abs(vgw01 - 1) >= 0.001, true)) AS setup_off,
       count(*) FILTER (WHERE coalesce(abs(vgw02 - 1) >= 0.001, true)) AS machine_off,
       count(*) FILTER (WHERE coalesce(abs(vgw03 - 1) >= 0.001, true)) AS labor_off,
       count(*) FILTER (WHERE [upper(trimmed(vge01)), upper(trimmed(vge02)), upper(trimmed(vge03))] <> ['H', 'H', 'H'])
           AS unit_off,
       count(*) FILTER (WHERE least(usr04, usr05) < 0 OR greatest(usr04, usr05) > 1) AS factor_off
FROM (SELECT *, trimmed(steus) AS control_key FROM operation_values WHERE vornr = '0020')
GROUP BY ROLLUP (control_key, resource)
