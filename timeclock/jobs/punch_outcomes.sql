-- The first reason a punch is lost, or the end of a session it forms and its partner.
WITH m AS (
  SELECT 'MSACCESS' AS data_source, p.person_id
  FROM punches p JOIN employees e ON upper(replace(p.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE p.data_source = 'MSACCESS' AND upper(replace(p.emp_code, ' ', '')) <> '' AND e.active
  UNION
  SELECT 'MSSQL', n.emp_seq_id
  FROM enrolments n JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
), p AS (
  SELECT id, ts, person_id, data_source, coalesce(direction, '') AS direction, CAST(ts AS DATE) AS day,
    CASE data_source WHEN 'MSSQL' THEN 'in' ELSE 'main door In' END AS entry,
    CASE data_source WHEN 'MSSQL' THEN 'out' ELSE 'main door Out' END AS leave,
    CASE WHEN data_source IS NULL OR data_source NOT IN ('MSSQL', 'MSACCESS') THEN 'unknown_source'
         WHEN (data_source, person_id) NOT IN (SELECT (data_source, person_id) FROM m WHERE person_id IS NOT NULL)
              OR person_id IS NULL THEN 'unmapped'
         WHEN ts IS NULL OR hour(ts) < 5 THEN 'outside_hours' END AS early
  FROM punches
), f AS (
  SELECT *,
    lead(direction) OVER (PARTITION BY data_source, person_id, day ORDER BY id) AS following,
    row_number() OVER (PARTITION BY data_source, person_id, day ORDER BY ts, id) AS place
  FROM p WHERE early IS NULL
), g AS (
  SELECT *, CASE WHEN following = direction THEN 'repeated_direction'
                 WHEN place = 1 AND direction = leave THEN 'leading_exit'
                 WHEN direction NOT IN (entry, leave) THEN 'unknown_direction' END AS lost
  FROM f
), k AS (
  SELECT *, row_number() OVER (PARTITION BY data_source, person_id, day, direction ORDER BY ts, id) AS k FROM g WHERE lost IS NULL
), j AS (
  SELECT a.id, a.data_source, a.person_id, a.direction = a.entry AS is_entry, b.id AS partner_id
  FROM k a LEFT JOIN k b ON a.data_source = b.data_source AND a.person_id = b.person_id AND a.day = b.day
    AND a.k = b.k AND a.direction <> b.direction
)
SELECT id, data_source, person_id, early AS outcome, CAST(NULL AS BIGINT) AS partner_id FROM p WHERE early IS NOT NULL
UNION ALL
SELECT id, data_source, person_id, lost, NULL FROM g WHERE lost IS NOT NULL
UNION ALL
SELECT id, data_source, person_id,
  CASE WHEN partner_id IS NOT NULL THEN 'paired' WHEN is_entry THEN 'open_entry' ELSE 'surplus_exit' END, partner_id
FROM j
