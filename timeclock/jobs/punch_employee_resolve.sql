-- Staged punches with every employee their device maps to.
WITH m AS (
  SELECT DISTINCT n.emp_seq_id AS person_id, e.id AS employee_id
  FROM enrolments n
  JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
)
SELECT p.id, p.ts, p.person_id, p.direction, p.facility, m.employee_id
FROM punches p JOIN m ON p.person_id = m.person_id
WHERE p.data_source = 'MSSQL'
