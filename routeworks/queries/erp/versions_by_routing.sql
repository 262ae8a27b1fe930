SELECT *, verid || ' (B' || alt_bom || if(locked, ', locked', '') || ')' AS label
FROM (
    SELECT DISTINCT material, trimmed(verid) AS verid, trimmed(plnnr) AS routing_group,
           coalesce(nullif(counter, ''), '0') AS group_counter, as_alternative(stlal) AS alt_bom,
           version_text, trimmed(mksp) <> '' AS locked
    FROM plant_versions
    WHERE plnty = 'N'
)
WHERE alt_bom IS NOT NULL
