-- Active employees whose code is closest to that of an enrolment without a match, at most two edits away.
WITH e AS (SELECT id, emp_id, active, upper(replace(emp_id, ' ', '')) AS code FROM employees WHERE emp_id IS NOT NULL),
n AS (SELECT DISTINCT emp_seq_id, emp_name, upper(replace(emp_name, ' ', '')) AS code FROM enrolments),
r AS (
  SELECT *, CASE WHEN code IN (SELECT code FROM e) THEN 'inactive' ELSE 'no_match' END AS reason
  FROM n WHERE code <> '' AND code NOT IN (SELECT code FROM e WHERE active)
), c AS (
  SELECT r.emp_seq_id, r.emp_name, r.reason, e.id AS employee_id, e.emp_id AS employee_code, levenshtein(r.code, e.code) AS distance
  FROM r JOIN e ON e.active AND e.code <> '' AND abs(length(e.code) - length(r.code)) <= 2
)
SELECT emp_seq_id, emp_name, reason, employee_id, employee_code, distance,
  employee_code IS NOT NULL AND upper(replace(employee_code, ' ', '')) IN (SELECT code FROM n WHERE code IS NOT NULL) AS enrolled
FROM c WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY emp_seq_id, emp_name)
