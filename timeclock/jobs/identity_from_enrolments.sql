-- Staged-source device map: enrolled names against active employee codes.
SELECT DISTINCT n.emp_seq_id AS person_id, e.id AS employee_id, 'MSSQL' AS data_source, e.emp_id AS employee_code
FROM enrolments n
JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
WHERE upper(replace(n.emp_name, ' ', '')) <> ''
  AND e.active
