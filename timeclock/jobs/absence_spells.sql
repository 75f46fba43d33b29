-- December 2023: absent days of active employees, joined where every working day between them is absent too.
WITH hd AS (SELECT DISTINCT CAST(check_in + INTERVAL 330 MINUTE AS DATE) AS d FROM attendance WHERE facility = 'PUBLIC_HOLIDAY'),
wd AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2023-12-01', DATE '2023-12-31', INTERVAL 1 DAY) t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5 AND CAST(g AS DATE) NOT IN (SELECT d FROM hd)),
marked AS (
  SELECT e.id AS employee_id, wd.day,
    EXISTS (SELECT 1 FROM attendance a WHERE a.employee_id = e.id AND CAST(a.check_in + INTERVAL 330 MINUTE AS DATE) = wd.day) AS present
  FROM employees e, wd WHERE e.active
), s AS (SELECT *, count(*) FILTER (present) OVER (PARTITION BY employee_id ORDER BY day) AS spell FROM marked)
SELECT employee_id, min(day) AS first_day, max(day) AS last_day, count(*) AS working_days
FROM s WHERE NOT present GROUP BY employee_id, spell
