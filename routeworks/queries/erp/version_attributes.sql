SELECT material, verid, version_text, plnty, plnnr AS routing_group, counter AS group_counter,
       coalesce(array_to_string(list_sort(resources), ', '), '') AS resources,
       coalesce(array_to_string(list_sort(tools), ', '), '') AS tools
FROM version_uses
