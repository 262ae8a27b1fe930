SELECT material, string_agg(alt_bom::VARCHAR, ', ' ORDER BY alt_bom) AS alt_boms,
       count(*) AS bom_count, min(alt_bom) AS first_bom
FROM (SELECT DISTINCT material, alt_bom FROM active_bom_rows WHERE alt_bom IS NOT NULL)
GROUP BY material
