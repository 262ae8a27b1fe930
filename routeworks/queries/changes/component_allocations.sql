WITH boms AS (
    SELECT * FROM active_bom_rows QUALIFY row_number() OVER (PARTITION BY material, alt_bom ORDER BY stlnr, stlal) = 1
), entries AS (
    SELECT material, alt_bom, generate_subscripts(components, 1)::INTEGER AS list_position,
           unnest(components, recursive := true)
    FROM boms
)
SELECT row_id, e.alt_bom, list_position, item, e.description,
       CASE WHEN regexp_matches(lower(e.description), 'carton|sheet|bag|silica|bubble|box') THEN '0030'
            WHEN e.description ILIKE '%lubricant%' AND upper(coalesce(sorting_center, r.sorting)) IN ('YMHI', 'YMHI-1')
                THEN '0030'
            ELSE '0020' END AS operation
FROM component_alt_boms a
JOIN valid_requests r USING (row_id)
JOIN entries e ON e.material = r.material
LEFT JOIN catalog_profiles c ON c.material = r.material AND c.routing_key = a.target_key
WHERE list_contains(string_split(a.alt_boms, ', '), 'B' || e.alt_bom) AND trimmed(e.vornr) = ''
