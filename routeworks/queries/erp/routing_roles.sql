WITH listed AS (
    SELECT material, routing_group, group_counter,
           list({number: number, center: work_center, steus: steus, qty: bmsch} ORDER BY number, plnkn) AS steps
    FROM routing_operations
    GROUP BY ALL
), roles AS (
    SELECT *, [s FOR s IN steps IF s.number = '0020'][1] AS production,
           [s FOR s IN steps IF s.number > '0020'] AS after_production
    FROM listed
), later AS (
    SELECT *, if(production IS NULL, steps, after_production) AS later_steps FROM roles
), picked AS (
    SELECT *, [s FOR s IN later_steps IF s.center ILIKE 'ymhi%'][1] AS sorting,
           [s FOR s IN later_steps IF s.steus = 'PP94'][-1] AS finish
    FROM later
)
SELECT material, routing_group, group_counter,
       production.center AS production_center, production.qty AS production_qty,
       sorting.number AS sorting_operation, sorting.center AS sorting_center,
       finish.number AS final_operation, finish.qty AS final_qty
FROM picked
