SELECT row_id, step, phase, blocked AS skip_reason,
       row_number() OVER (ORDER BY phase, action <> 'Delete', row_id) AS run_order
FROM valid_requests
JOIN (VALUES ('Add', 'CreateRouting', 1), ('Add', 'AllocateComponents', 2), ('Add', 'CreateProductionVersion', 3),
             ('Delete', 'InactivateRouting', 1), ('Delete', 'DeleteProductionVersion', 3),
             ('Assign Components', 'AllocateComponents', 2)) recipe(action, step, phase) USING (action)
WHERE NOT (action = 'Add' AND phase = 2 AND (dept = 'PLT' OR lower(assign_components) IN ('no', 'n', '0', 'false')))
