-- The live header rows of the plant.
SELECT *, ltrim(matnr, '0') AS material, plnnr AS routing_group, as_counter(plnal) AS group_counter,
       if(regexp_full_match(trimmed(plnal), '[0-9]+'), trimmed(plnal)::BIGINT, 0) AS counter_number,
       trimmed(ktext) AS description, delkz = 'X' AS flagged,
       trimmed(loekz) = '' AS undeleted, trimmed(link_loekz) = '' AS linked
FROM routing_header
WHERE werks = '1901' AND dw_soft_delete_flag = 0
