-- Devices mapped to two or more employees.
WITH m AS (
  SELECT DISTINCT 'MSACCESS' AS data_source, p.person_id, e.id AS employee_id
  FROM punches p
  JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE p.data_source = 'MSACCESS' AND upper(replace(p.emp_code, ' ', '')) <> '' AND e.active
  UNION
  SELECT DISTINCT 'MSSQL', n.emp_seq_id, e.id
  FROM enrolments n
  JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
)
SELECT data_source, person_id, count(DISTINCT employee_id) AS employee_count,
       list_sort(list(DISTINCT employee_id)) AS employee_ids
FROM m GROUP BY data_source, person_id HAVING count(DISTINCT employee_id) >= 2
