-- Enrolments that map to no active employee, with the reason.
WITH pairs AS (SELECT DISTINCT emp_seq_id, emp_name FROM enrolments),
codes AS (
  SELECT upper(replace(emp_id, ' ', '')) AS code, bool_or(coalesce(active, false)) AS any_active
  FROM employees WHERE emp_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT p.emp_seq_id, p.emp_name,
    CASE WHEN p.emp_name IS NULL OR upper(replace(p.emp_name, ' ', '')) = '' THEN 'blank'
         WHEN c.code IS NULL THEN 'no_match'
         WHEN NOT c.any_active THEN 'inactive' END AS reason
  FROM pairs p LEFT JOIN codes c ON c.code = upper(replace(p.emp_name, ' ', ''))
) WHERE reason IS NOT NULL
