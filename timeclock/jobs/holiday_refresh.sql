-- Attendance with its holiday credits rebuilt.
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
),
base AS (SELECT * FROM attendance WHERE NOT coalesce(facility = 'PUBLIC_HOLIDAY', false)),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, check_in, check_out ORDER BY description) AS rn FROM cred) WHERE rn = 1
)
SELECT employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM base
UNION ALL
SELECT employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM win w
WHERE NOT EXISTS (SELECT 1 FROM base a WHERE a.employee_id IS NOT DISTINCT FROM w.employee_id
  AND a.check_in IS NOT DISTINCT FROM w.check_in AND a.check_out IS NOT DISTINCT FROM w.check_out)
