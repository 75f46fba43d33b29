-- Ordered entry and exit events on the range days.
WITH rd AS (
  SELECT DISTINCT employee_id, CAST(check_in AS DATE) AS day FROM attendance
  WHERE check_in >= TIMESTAMP '2023-12-01' AND check_in < TIMESTAMP '2024-02-01'
),
ev0 AS (
  SELECT employee_id, check_in AS ts, 'IN' AS direction, check_in AS row_check_in, check_out AS row_check_out FROM attendance WHERE check_in IS NOT NULL
  UNION ALL
  SELECT employee_id, check_out, 'OUT', check_in, check_out FROM attendance WHERE check_out IS NOT NULL
), ev AS (
  SELECT e.employee_id, CAST(e.ts AS DATE) AS day,
    row_number() OVER (PARTITION BY e.employee_id, CAST(e.ts AS DATE) ORDER BY e.ts,
      CASE WHEN e.direction = 'OUT' AND NOT coalesce(e.row_check_out = e.row_check_in, false) THEN 0 WHEN e.direction = 'IN' THEN 1 ELSE 2 END,
      e.row_check_in, e.row_check_out) AS seq,
    e.ts, e.direction, e.row_check_in, e.row_check_out
  FROM ev0 e WHERE (e.employee_id, CAST(e.ts AS DATE)) IN (SELECT employee_id, day FROM rd)
), nx AS (
  SELECT *, lead(direction) OVER (PARTITION BY employee_id, day ORDER BY seq) AS next_dir,
            lead(ts) OVER (PARTITION BY employee_id, day ORDER BY seq) AS next_ts FROM ev
)
SELECT employee_id, day, seq, ts, direction, row_check_in, row_check_out FROM ev
