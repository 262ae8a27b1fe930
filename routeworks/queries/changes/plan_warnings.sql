WITH planned AS (
    SELECT row_id, layout, 'copy source ' || source_key AS lead_in, c.*
    FROM routing_creations
    JOIN valid_requests r USING (row_id)
    JOIN assign_layouts USING (row_id)
    JOIN catalog_profiles c ON c.material = r.material AND c.routing_key = source_key
)
SELECT row_id, 1 AS warning_no,
       lead_in || ': name and operations disagree about YMHI (''' || description
           || '''); the operations were used' AS warning
FROM planned WHERE (description ILIKE '%ymhi%') <> (sorting_operation IS NOT NULL)
UNION ALL
SELECT row_id, 2, lead_in || ' has no production operation 0020' FROM planned WHERE production_center IS NULL
UNION ALL
SELECT row_id, 3, lead_in || ' has a YMHI sorting operation, layout ' || layout || ' expects none'
FROM planned WHERE sorting_operation IS NOT NULL AND layout <> 'MD_SORTING'
UNION ALL
SELECT row_id, 4, lead_in || ' has no final step (PP94)' FROM planned WHERE final_operation IS NULL
UNION ALL
SELECT row_id, 5, 'layout ' || layout || ' not verified on ERP yet' FROM planned
UNION ALL
SELECT row_id, 6, 'alt BOM ' || alt_bom
       || ' is not an active alt BOM (' || coalesce('[' || alt_boms || ']', 'none') || ')'
FROM valid_requests r LEFT JOIN active_alt_boms USING (material)
WHERE action = 'Add' AND blocked IS NULL AND alt_bom <> 'ALL BOM'
  AND NOT EXISTS (SELECT 1 FROM active_bom_rows b WHERE b.material = r.material AND b.alt_bom = r.bom_number)
