-- Attendance with the records of one employee code merged into the latest active one.
WITH c AS (
  SELECT id, coalesce(active, false) AS active, upper(replace(emp_id, ' ', '')) AS code FROM employees WHERE upper(replace(emp_id, ' ', '')) <> ''
), m AS (
  SELECT id, first_value(id) OVER (PARTITION BY code ORDER BY active DESC, id DESC) AS survivor FROM c
  QUALIFY count(*) OVER (PARTITION BY code) > 1
), r AS (SELECT a.*, m.survivor FROM attendance a LEFT JOIN m ON m.id = a.employee_id)
SELECT coalesce(survivor, employee_id) AS employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM r
QUALIFY survivor IS NULL OR rank() OVER (PARTITION BY survivor, check_in, check_out ORDER BY employee_id <> survivor, employee_id) = 1
