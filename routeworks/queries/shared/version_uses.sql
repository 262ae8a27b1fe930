-- Each version with the lists of its machines and tools.
SELECT material, verid, version_text, v.plnty, v.plnnr, counter,
       list_distinct(list(nullif(upper(work_center), ''))) AS resources,
       list_distinct(flatten(list(
           [nullif(upper(ltrim(trimmed(t.matnr), '0')), '') FOR t IN coalesce(tools, []) IF trimmed(t.loekz) = '']
       ))) AS tools
FROM plant_versions v
JOIN center_operations o ON o.plnty = v.plnty AND o.plnnr = v.plnnr AND as_counter(o.plnal) = v.counter
WHERE o.live AND o.undeleted AND objty = 'A'
GROUP BY material, verid, version_text, v.plnty, v.plnnr, counter
