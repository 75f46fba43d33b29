-- Rows, employees and hours per facility and local month.
SELECT facility, CAST(date_trunc('month', check_in + INTERVAL 330 MINUTE) AS DATE) AS month, count(*) AS row_count,
  count(DISTINCT employee_id) AS employees, sum(worked_hours) AS hours
FROM attendance WHERE check_in IS NOT NULL GROUP BY 1, 2
