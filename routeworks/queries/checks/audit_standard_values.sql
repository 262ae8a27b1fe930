WITH fields AS (
    SELECT row_id, unnest([1, 2, 3]) AS place, unnest(['Setup', 'Machine', 'Labor']) AS label,
           unnest([production.vgw01, production.vgw02, production.vgw03]) AS amount,
           unnest([production.vge01, production.vge02, production.vge03]) AS unit
    FROM audited_requests
), problems AS (
    SELECT row_id, string_agg(
        CASE WHEN amount IS NULL THEN label || ' blank'
             WHEN abs(amount - 1) >= 0.001 THEN printf('%s %.3f', label, amount)
             WHEN trimmed(unit) = '' THEN label || ' unit blank'
             WHEN upper(trimmed(unit)) <> 'H' THEN label || ' unit ' || upper(trimmed(unit)) END,
        '; ' ORDER BY place) AS found
    FROM fields
    GROUP BY row_id
)
SELECT row_id, production.vgw01 AS setup, production.vgw02 AS machine, production.vgw03 AS labor,
       if(production IS NULL, 'No routing found', coalesce(found, 'Match')) AS std_value_check
FROM audited_requests JOIN problems USING (row_id)
