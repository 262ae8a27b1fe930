-- The valid requests with all their values, and the reason to skip those of a discontinued material.
SELECT v.*, c.own_key, c.copy_key, c.sorting_capacity, c.efficiency, c.utilization, c.assign_components,
       try_cast(v.alt_bom AS BIGINT) AS bom_number,
       CASE WHEN v.material IN (SELECT material FROM plant_materials WHERE discontinued)
            THEN 'material status E3 (not active in this plant)' END AS blocked
FROM validate_requests v JOIN request_cells c USING (row_id)
WHERE error IS NULL
