SELECT material,
       (SELECT count(*) FROM material_plant WHERE werks = '1901' AND ltrim(matnr, '0') = material) AS plant_rows,
       (SELECT count(*) FROM routing_header WHERE werks = '1901' AND ltrim(matnr, '0') = material) AS header_rows,
       (SELECT count(*)
        FROM (SELECT DISTINCT ltrim(matnr, '0') AS owner, plnty, plnnr, plnal FROM routing_header WHERE werks = '1901')
        JOIN routing_operation USING (plnty, plnnr, plnal)
        WHERE owner = material) AS operation_rows,
       (SELECT count(*) FROM material_bom WHERE werks = '1901' AND ltrim(matnr, '0') = material) AS bom_rows,
       (SELECT count(*) FROM production_version WHERE werks = '1901' AND ltrim(matnr, '0') = material) AS version_rows
FROM (SELECT DISTINCT material FROM request_cells WHERE material <> '')
