-- Normalised employee codes shared by two or more employee rows.
SELECT upper(replace(emp_id, ' ', '')) AS code, count(*) AS employee_count,
       count(*) FILTER (WHERE active) AS active_count
FROM employees
WHERE emp_id IS NOT NULL AND upper(replace(emp_id, ' ', '')) <> ''
GROUP BY 1 HAVING count(*) >= 2
