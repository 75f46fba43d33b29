-- One holiday credit per eligible employee per 2024 calendar line.
WITH elig AS (
  SELECT e.id AS employee_id FROM employees e
  WHERE e.active AND e.resource_id IN (SELECT id FROM resources WHERE active)
    AND EXISTS (SELECT 1 FROM accounts WHERE name ILIKE '%kestrel%communications%')
),
cred AS (
  SELECT elig.employee_id, CAST(h.date AS TIMESTAMP) + INTERVAL 270 MINUTE AS check_in,
         CAST(h.date AS TIMESTAMP) + INTERVAL 750 MINUTE AS check_out, 8.0::DOUBLE AS worked_hours,
         'public holidays' AS remarks, h.name AS description, 'PUBLIC_HOLIDAY' AS facility
  FROM elig, holidays h
  WHERE h.year_id IN (SELECT id FROM holiday_years WHERE year = 2024)
)
SELECT * FROM cred
