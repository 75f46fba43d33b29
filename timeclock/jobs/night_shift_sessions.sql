-- Sessions across midnight: a device's entries, each with the last exit before its next entry and at most 14 hours later.
WITH p AS (
  SELECT id, ts, person_id, data_source, facility, direction IN ('in', 'main door In') AS entry
  FROM punches
  WHERE ts IS NOT NULL AND person_id IS NOT NULL
    AND ((data_source = 'MSSQL' AND direction IN ('in', 'out')) OR (data_source = 'MSACCESS' AND direction IN ('main door In', 'main door Out')))
), o AS (
  SELECT *, count(*) FILTER (entry) OVER w AS session, lead(entry) OVER w AS next_entry, lead(ts) OVER w AS next_ts
  FROM p WINDOW w AS (PARTITION BY data_source, person_id ORDER BY ts, id)
), s AS (
  SELECT i.id, i.data_source, i.person_id, i.ts, i.facility, max(x.ts) AS left_at
  FROM o i LEFT JOIN o x ON x.data_source = i.data_source AND x.person_id = i.person_id AND x.session = i.session
    AND NOT x.entry AND x.ts <= i.ts + INTERVAL 14 HOUR
  WHERE i.entry AND NOT coalesce(i.next_entry AND i.next_ts <= i.ts + INTERVAL 14 HOUR, false)
  GROUP BY ALL
), m AS (
  SELECT DISTINCT 'MSSQL' AS data_source, n.emp_seq_id AS person_id, e.id AS employee_id
  FROM enrolments n JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
  UNION ALL
  SELECT DISTINCT 'MSACCESS', n.person_id, e.id
  FROM punches n JOIN employees e ON upper(replace(n.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE n.data_source = 'MSACCESS' AND upper(replace(n.emp_code, ' ', '')) <> '' AND e.active
)
SELECT s.id AS punch_id, m.employee_id, s.ts - INTERVAL 330 MINUTE AS check_in, s.left_at - INTERVAL 330 MINUTE AS check_out,
  (epoch_us(s.left_at) - epoch_us(s.ts)) / 3600000000.0 AS worked_hours, s.facility
FROM s JOIN m USING (data_source, person_id)
