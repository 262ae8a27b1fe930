WITH held AS (
    SELECT material, list(try_cast(trimmed(verid) AS BIGINT)) AS numbers
    FROM plant_versions v
    WHERE regexp_full_match(trimmed(verid), '[0-9]+')
      AND NOT EXISTS (SELECT 1 FROM version_deletes d WHERE d.material = v.material AND d.verid = trimmed(v.verid))
    GROUP BY material
), numbered AS (
    SELECT *, length(version_text) > 40 AS too_long,
           coalesce(list_max([n FOR n IN numbers IF n < 5000]), 0)
               + row_number() OVER (PARTITION BY material, length(version_text) > 40 ORDER BY row_id, alt_bom) AS number
    FROM wanted_versions JOIN missing_versions USING (row_id) LEFT JOIN held USING (material)
    WHERE skip_reason IS NULL AND NOT present
), screened AS (
    SELECT *, CASE WHEN too_long THEN 'text too long'
                   WHEN number > 5000 OR list_contains(numbers, number) THEN 'no free version number' END AS error
    FROM numbered
)
SELECT row_id, alt_bom, material, existing_key AS target_key, version_text,
       if(error IS NULL, printf('%04d', number), NULL) AS verid, error
FROM screened
