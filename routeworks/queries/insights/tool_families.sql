WITH RECURSIVE uses AS (
    SELECT DISTINCT material, ltrim(upper(trimmed(entry.matnr)), '0') AS tool
    FROM (SELECT material, unnest(tools) AS entry
          FROM plant_headers h JOIN center_operations o USING (plnty, plnnr, plnal)
          WHERE h.undeleted AND linked AND plnty = 'N' AND NOT flagged AND o.live AND o.undeleted AND vornr = '0020')
    WHERE trimmed(entry.loekz) = '' AND tool <> ''
), relatives AS (
    SELECT DISTINCT material, material AS relative FROM uses
    UNION
    SELECT r.material, theirs.material
    FROM relatives r JOIN uses ours ON ours.material = r.relative JOIN uses theirs USING (tool)
)
SELECT r.material, min(relative) AS family, count(DISTINCT relative) AS family_size,
       count(DISTINCT tool) AS family_tools
FROM relatives r JOIN uses ON uses.material = r.relative
GROUP BY r.material
