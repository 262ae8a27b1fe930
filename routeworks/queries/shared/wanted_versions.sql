-- One row per Add and alternative that it wants, with the text its version would get and whether it has one.
WITH wanted AS (
    SELECT row_id, material, bom_number AS alt_bom FROM valid_requests WHERE action = 'Add' AND bom_number IS NOT NULL
    UNION
    SELECT row_id, material, b.alt_bom
    FROM valid_requests r JOIN active_bom_rows b USING (material)
    WHERE action = 'Add' AND r.alt_bom = 'ALL BOM' AND b.alt_bom IS NOT NULL
), described AS (
    SELECT w.*, existing_key, coalesce(c.description, n.description) AS description
    FROM wanted w
    JOIN routing_creations n USING (row_id)
    LEFT JOIN catalog_profiles c ON c.material = w.material AND c.routing_key = existing_key
), shortened AS (
    SELECT *, regexp_replace(description, '[\s\pZ]*-[\s\pZ]*' || regexp_escape(material), '') AS short FROM described
)
SELECT row_id, material, alt_bom, existing_key,
       if(length(description || ' B' || alt_bom) > 40, trimmed(short), description) || ' B' || alt_bom AS version_text,
       EXISTS (SELECT 1 FROM versions_by_routing v
               WHERE v.material = s.material AND v.routing_group || '/' || v.group_counter = s.existing_key
                 AND v.alt_bom = s.alt_bom) AS present
FROM shortened s
