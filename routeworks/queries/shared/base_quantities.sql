-- The distinct live, undeleted operations of all plants that have a work center and a quantity.
SELECT DISTINCT plnty, plnnr, plnal, plnkn, arbid, bmsch
FROM center_operations
WHERE live AND undeleted AND arbid IS NOT NULL AND bmsch IS NOT NULL
