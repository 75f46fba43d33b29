-- Attendance with missing hours filled from entry-exit pairs.
WITH pd AS (SELECT DISTINCT employee_id, CAST(check_in AS DATE) AS day FROM attendance WHERE worked_hours IS NULL AND check_in IS NOT NULL),
pr AS (SELECT * FROM attendance WHERE worked_hours IS NULL),
ev0 AS (
  SELECT employee_id, check_in AS ts, 'IN' AS direction, check_in AS row_check_in, check_out AS row_check_out FROM pr WHERE check_in IS NOT NULL
  UNION ALL
  SELECT employee_id, check_out, 'OUT', check_in, check_out FROM pr WHERE check_out IS NOT NULL
), ev AS (
  SELECT e.employee_id, CAST(e.ts AS DATE) AS day,
    row_number() OVER (PARTITION BY e.employee_id, CAST(e.ts AS DATE) ORDER BY e.ts,
      CASE WHEN e.direction = 'OUT' AND NOT coalesce(e.row_check_out = e.row_check_in, false) THEN 0 WHEN e.direction = 'IN' THEN 1 ELSE 2 END,
      e.row_check_in, e.row_check_out) AS seq,
    e.ts, e.direction, e.row_check_in, e.row_check_out
  FROM ev0 e WHERE (e.employee_id, CAST(e.ts AS DATE)) IN (SELECT employee_id, day FROM pd)
), nx AS (
  SELECT *, lead(direction) OVER (PARTITION BY employee_id, day ORDER BY seq) AS next_dir,
            lead(ts) OVER (PARTITION BY employee_id, day ORDER BY seq) AS next_ts FROM ev
),
w AS (
  SELECT employee_id, check_in, arg_max(h, seq) AS h FROM (
    SELECT employee_id, ts AS check_in, seq,
      CASE WHEN direction = 'IN' AND next_dir = 'OUT' THEN (epoch_us(next_ts) - epoch_us(ts)) / 3600000000.0 END AS h
    FROM nx WHERE (direction = 'IN' AND next_dir = 'OUT')
  ) GROUP BY 1, 2
)
SELECT a.employee_id, a.check_in, a.check_out,
  CASE WHEN w.employee_id IS NOT NULL THEN w.h ELSE a.worked_hours END AS worked_hours, a.remarks, a.description, a.facility
FROM attendance a LEFT JOIN w ON w.employee_id = a.employee_id AND w.check_in = a.check_in
