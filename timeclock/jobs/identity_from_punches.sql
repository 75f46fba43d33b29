-- File-source device map: codes typed on punches against active employee codes.
SELECT DISTINCT p.person_id, e.id AS employee_id, 'MSACCESS' AS data_source, e.emp_id AS employee_code
FROM punches p
JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
WHERE p.data_source = 'MSACCESS'
  AND upper(replace(p.emp_code, ' ', '')) <> ''
  AND e.active
