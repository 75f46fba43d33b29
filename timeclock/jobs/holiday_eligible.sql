-- Employees receiving public-holiday credits.
WITH elig AS (
  SELECT e.id AS employee_id FROM employees e
  WHERE e.active AND e.resource_id IN (SELECT id FROM resources WHERE active)
    AND EXISTS (SELECT 1 FROM accounts WHERE name ILIKE '%kestrel%communications%')
)
SELECT employee_id FROM elig
