-- Links of the stored map before and after both door-reader systems are mapped anew.
WITH fresh AS (
  SELECT 'MSACCESS' AS data_source, p.person_id, e.id AS employee_id
  FROM punches p JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE p.data_source = 'MSACCESS' AND upper(replace(p.emp_code, ' ', '')) <> '' AND e.active
  UNION
  SELECT 'MSSQL', n.emp_seq_id, e.id
  FROM enrolments n JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
), links AS (
  SELECT data_source, person_id, employee_id, true AS old, false AS new FROM identity_map
  UNION ALL
  SELECT data_source, person_id, employee_id, false, true FROM identity_map
  WHERE data_source IS NULL OR data_source NOT IN ('MSACCESS', 'MSSQL')
  UNION ALL
  SELECT data_source, person_id, employee_id, false, true FROM fresh
)
SELECT data_source, person_id, employee_id,
  CASE WHEN bool_or(old) AND bool_or(new) THEN 'kept' WHEN bool_or(new) THEN 'added' ELSE 'removed' END AS change
FROM links GROUP BY data_source, person_id, employee_id
