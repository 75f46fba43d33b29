-- Pairs of one employee's closed rows whose intervals overlap.
WITH r AS (SELECT DISTINCT employee_id, check_in, check_out FROM attendance WHERE check_in IS NOT NULL AND check_out IS NOT NULL AND check_in < check_out)
SELECT a.employee_id, a.check_in AS a_check_in, a.check_out AS a_check_out, b.check_in AS b_check_in, b.check_out AS b_check_out,
  (epoch_us(least(a.check_out, b.check_out)) - epoch_us(b.check_in)) / 3600000000.0 AS overlap_hours
FROM r a JOIN r b ON a.employee_id = b.employee_id AND (a.check_in, a.check_out) < (b.check_in, b.check_out)
  AND a.check_in < b.check_out AND b.check_in < a.check_out
