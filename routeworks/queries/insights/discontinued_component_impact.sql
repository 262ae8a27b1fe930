WITH RECURSIVE parts AS (
    SELECT DISTINCT material, ltrim(part.idnrk, '0') AS component
    FROM (SELECT material, unnest(components) AS part FROM active_bom_rows)
    WHERE trimmed(material) <> '' AND trimmed(component) <> ''
), retired AS (
    SELECT material FROM plant_materials WHERE discontinued
), paths AS (
    SELECT material, component AS blocking_material, [material] AS visited FROM parts WHERE component IN (FROM retired)
    UNION ALL
    SELECT parts.material, blocking_material, list_append(visited, parts.material)
    FROM paths JOIN parts ON parts.component = paths.material
    WHERE NOT list_contains(visited, parts.material)
)
SELECT material, len(visited)::INTEGER AS depth, blocking_material, material IN (FROM retired) AS self_discontinued
FROM paths
QUALIFY row_number() OVER (PARTITION BY material ORDER BY len(visited), blocking_material) = 1
