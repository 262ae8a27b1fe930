SELECT row_id, material,
       if(material <> '' AND material IN (SELECT trimmed(matrix_name) FROM tool_plan_matrix
           WHERE detail_id IS NOT NULL),
          'Found', 'Not Found') AS tpm_exist
FROM request_cells
