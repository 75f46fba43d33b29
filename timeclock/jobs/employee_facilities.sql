-- Site labels of the systems mapping to each employee.
WITH m AS (
  SELECT DISTINCT 'MSACCESS' AS data_source, e.id AS employee_id
  FROM punches p
  JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE p.data_source = 'MSACCESS' AND upper(replace(p.emp_code, ' ', '')) <> '' AND e.active
  UNION
  SELECT DISTINCT 'MSSQL', e.id
  FROM enrolments n
  JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
), f AS (
  SELECT employee_id, bool_or(data_source = 'MSACCESS') AS a, bool_or(data_source = 'MSSQL') AS s
  FROM m GROUP BY employee_id
)
SELECT e.id AS employee_id,
  CASE WHEN f.employee_id IS NULL THEN NULL
       ELSE concat_ws(',', CASE WHEN f.a THEN 'Harbour View Centre' END, CASE WHEN f.s THEN 'Riverside Tech Park' END) END AS facilities
FROM employees e LEFT JOIN f ON f.employee_id = e.id
