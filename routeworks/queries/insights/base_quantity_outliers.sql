SELECT *, if(bmsch > 100 * median_qty, 'High', 'Low') AS direction
FROM base_quantities
JOIN (SELECT arbid, median(bmsch) AS median_qty FROM base_quantities WHERE bmsch > 0 GROUP BY arbid) USING (arbid)
WHERE bmsch > 100 * median_qty OR 100 * bmsch < median_qty
