-- Devices whose punches map to no active employee in their own source.
WITH m AS (
  SELECT DISTINCT 'MSACCESS' AS data_source, p.person_id
  FROM punches p
  JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE p.data_source = 'MSACCESS' AND upper(replace(p.emp_code, ' ', '')) <> '' AND e.active
  UNION
  SELECT DISTINCT 'MSSQL', n.emp_seq_id
  FROM enrolments n
  JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
)
SELECT p.data_source, p.person_id, count(*) AS punch_count, min(p.ts) AS first_ts, max(p.ts) AS last_ts
FROM punches p
WHERE p.data_source IN ('MSACCESS', 'MSSQL')
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.data_source = p.data_source AND m.person_id IS NOT DISTINCT FROM p.person_id)
GROUP BY p.data_source, p.person_id
