-- December 2023 working days without any attendance row, per active employee.
WITH hd AS (SELECT DISTINCT CAST(check_in + INTERVAL 330 MINUTE AS DATE) AS d FROM attendance WHERE facility = 'PUBLIC_HOLIDAY'),
wd AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5 AND CAST(g AS DATE) NOT IN (SELECT d FROM hd)),
present AS (SELECT DISTINCT employee_id, CAST(check_in + INTERVAL 330 MINUTE AS DATE) AS day FROM attendance WHERE check_in IS NOT NULL)
SELECT e.id AS employee_id, wd.day FROM employees e, wd WHERE e.active
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.employee_id = e.id AND p.day = wd.day)
