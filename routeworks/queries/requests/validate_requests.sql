WITH typed AS (
    SELECT *, CASE lower(action) WHEN 'add' THEN 'Add' WHEN 'create' THEN 'Add' WHEN 'delete' THEN 'Delete'
                                 WHEN 'assign components' THEN 'Assign Components' END AS kind,
           CASE upper(alt_bom) WHEN 'ALL BOM' THEN 'ALL BOM' WHEN '' THEN '1' ELSE bom_digits END AS choice
    FROM request_cells
), screened AS (
    SELECT *, CASE
        WHEN kind IS NULL THEN 'Action ''' || action || ''' unknown (use Add, Delete, Assign Components)'
        WHEN upper(dept) NOT IN ('MD', 'AS', 'PLT', 'STP') THEN 'Dept ''' || dept || ''' unknown (use MD, AS, PLT, STP)'
        WHEN '' IN (material, resource) THEN 'Material or Resource missing'
        WHEN kind = 'Add' AND real_sorting <> '' AND sorting_capacity IS NULL THEN 'Sorting/ Lubricant Capacity missing'
        WHEN kind = 'Add' AND capacity IS NULL THEN 'Capacity missing'
        WHEN kind <> 'Delete' AND choice IS NULL THEN 'Alt Bom ''' || alt_bom || ''' is not a number or ALL BOM'
    END AS error
    FROM typed
)
SELECT row_id, error, kind AS action, upper(dept) AS dept, material, resource, real_tool AS tool,
       if(kind = 'Delete', '', real_sorting) AS sorting, if(kind = 'Delete', NULL, choice) AS alt_bom,
       if(kind = 'Add', capacity, NULL) AS capacity,
       if(kind = 'Add', nullif(trunc(tool_cavity)::BIGINT, 0), NULL) AS tool_cavity
FROM screened WHERE error IS NULL
UNION ALL BY NAME
SELECT row_id, error FROM screened WHERE error IS NOT NULL
