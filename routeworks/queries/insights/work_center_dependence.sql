SELECT production_center AS work_center, count(*) AS routings, count(DISTINCT material) AS materials,
       count(DISTINCT material) FILTER (WHERE machines = 1) AS sole_materials
FROM (
    SELECT *, count(DISTINCT production_center) OVER (PARTITION BY material) AS machines
    FROM catalog_profiles
    WHERE NOT flagged AND NOT trial AND status = '4' AND production_center <> ''
)
GROUP BY production_center
