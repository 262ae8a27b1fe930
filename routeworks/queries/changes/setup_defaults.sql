SELECT DISTINCT row_id, plnkn, source_key, vornr, vgw01 AS old_setup, 1::DOUBLE AS setup,
       if(trimmed(vge01) = '', 'H', trimmed(vge01)) AS setup_unit
FROM routing_creations JOIN center_operations ON source_key = plnnr || '/' || as_counter(plnal)
WHERE plnty = 'N' AND live AND undeleted AND trimmed(vornr) <> '' AND coalesce(vgw01, 0) = 0
