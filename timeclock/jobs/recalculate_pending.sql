-- Attendance after rebuilding credits and validating the pending days.
WITH purged AS (SELECT * FROM attendance WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)),
elig AS (
  SELECT e.id AS employee_id FROM employees e
  WHERE e.active AND e.resource_id IN (SELECT id FROM resources WHERE active)
    AND EXISTS (SELECT 1 FROM accounts WHERE name ILIKE '%kestrel%communications%')
),
cred AS (
  SELECT elig.employee_id, CAST(h.date AS TIMESTAMP) + INTERVAL 270 MINUTE AS check_in,
         CAST(h.date AS TIMESTAMP) + INTERVAL 750 MINUTE AS check_out, 8.0::DOUBLE AS worked_hours,
         'public holidays' AS remarks, h.name AS description, 'PUBLIC_HOLIDAY' AS facility
  FROM elig, holidays h
  WHERE h.year_id IN (SELECT id FROM holiday_years WHERE year = 2024)
),
hwin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, check_in, check_out ORDER BY description) AS rn FROM cred) WHERE rn = 1
),
wh AS (
  SELECT employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM purged
  UNION ALL
  SELECT employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM hwin w
  WHERE NOT EXISTS (SELECT 1 FROM purged a WHERE a.employee_id IS NOT DISTINCT FROM w.employee_id
    AND a.check_in IS NOT DISTINCT FROM w.check_in AND a.check_out IS NOT DISTINCT FROM w.check_out)
),
el AS (
  SELECT l.id AS leave_id, l.employee_id, l.private_name, abs(l.number_of_days) AS days,
         l.date_from + INTERVAL 330 MINUTE AS local_from, l.date_to + INTERVAL 330 MINUTE AS local_to,
         l.holiday_status_id
  FROM leaves l
  WHERE l.holiday_status_id IN (SELECT id FROM leave_types)
    AND l.state IS NOT NULL AND l.state <> 'refuse'
    AND l.date_from >= TIMESTAMP '2024-01-01' AND l.date_from < TIMESTAMP '2025-01-01'
),
hd AS (SELECT DISTINCT CAST(check_in AS DATE) AS d FROM wh WHERE remarks = 'public holidays'),
wd AS (
  SELECT el.*, CAST(g.d AS DATE) AS day
  FROM el, LATERAL (SELECT unnest(generate_series(CAST(el.local_from AS DATE), CAST(el.local_to AS DATE), INTERVAL 1 DAY)) AS d) g
  WHERE CAST(el.local_from AS DATE) <= CAST(el.local_to AS DATE)
    AND isodow(CAST(g.d AS DATE)) <= 5
    AND CAST(g.d AS DATE) NOT IN (SELECT d FROM hd)
),
cap AS (
  SELECT * FROM (
    SELECT wd.*, row_number() OVER (PARTITION BY leave_id ORDER BY day) AS n FROM wd
  ) WHERE n <= coalesce(CAST(ceil(days) AS BIGINT), 0)
),
tot AS (
  SELECT employee_id, CAST(check_in AS DATE) AS day, sum(worked_hours) AS hours,
         min(check_in) AS first_in, max(check_out) AS last_out
  FROM wh WHERE check_in IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT c.*, t.hours, t.first_in, t.last_out,
    epoch_us(t.first_in + INTERVAL 330 MINUTE) - epoch_us(date_trunc('day', t.first_in + INTERVAL 330 MINUTE)) - 36000000000 AS late_raw,
    68400000000 - (epoch_us(t.last_out + INTERVAL 330 MINUTE) - epoch_us(date_trunc('day', t.last_out + INTERVAL 330 MINUTE))) AS early_raw
  FROM cap c LEFT JOIN tot t ON t.employee_id = c.employee_id AND t.day = c.day
), m AS (
  SELECT *, CASE WHEN late_raw > 0 THEN late_raw END AS late, CASE WHEN early_raw > 0 THEN early_raw END AS early FROM j
), placed AS (
  SELECT *,
    CASE WHEN days >= 1 THEN 'full'
         WHEN hours > 0 AND hours < 8 AND late IS NOT NULL AND early IS NOT NULL AND late < early THEN 'after'
         WHEN hours > 0 AND hours < 8 AND late IS NOT NULL AND early IS NOT NULL THEN 'before'
         WHEN NOT coalesce(hours > 0 AND hours < 8, false) THEN 'default' END AS placement
  FROM m
), rows AS (
  SELECT leave_id, employee_id,
    CASE placement WHEN 'full' THEN CAST(day AS TIMESTAMP) + INTERVAL 270 MINUTE
                   WHEN 'after' THEN last_out
                   WHEN 'before' THEN first_in - INTERVAL 240 MINUTE
                   ELSE CAST(day AS TIMESTAMP) + INTERVAL 270 MINUTE END AS check_in,
    CASE placement WHEN 'full' THEN CAST(day AS TIMESTAMP) + INTERVAL 810 MINUTE
                   WHEN 'after' THEN last_out + INTERVAL 240 MINUTE
                   WHEN 'before' THEN first_in
                   ELSE CAST(day AS TIMESTAMP) + INTERVAL 510 MINUTE END AS check_out,
    CASE WHEN placement = 'full' THEN 8.0 ELSE 4.0 END AS worked_hours,
    'LEAVE' AS remarks, private_name AS description, 'LEAVE' AS facility, placement, holiday_status_id
  FROM placed WHERE placement IS NOT NULL
),
lwin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id, check_in, check_out ORDER BY leave_id) AS rn FROM rows) WHERE rn = 1
),
cr AS (
  SELECT employee_id, check_in, check_out, worked_hours, remarks, description, facility FROM wh
  UNION ALL
  SELECT employee_id, check_in, check_out, CAST(worked_hours AS DOUBLE), remarks, description, facility FROM lwin w
  WHERE NOT EXISTS (SELECT 1 FROM wh a WHERE a.employee_id IS NOT DISTINCT FROM w.employee_id
    AND a.check_in IS NOT DISTINCT FROM w.check_in AND a.check_out IS NOT DISTINCT FROM w.check_out)
),
pd AS (
  SELECT DISTINCT employee_id, CAST(check_in AS DATE) AS day FROM cr WHERE worked_hours IS NULL AND check_in IS NOT NULL
  EXCEPT
  SELECT DISTINCT employee_id, CAST(check_in AS DATE) FROM cr WHERE remarks = 'Invalid entries'
),
pr AS (SELECT * FROM cr WHERE worked_hours IS NULL),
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
bad AS (SELECT DISTINCT employee_id, day FROM nx WHERE next_dir = direction),
flagged AS (
SELECT a.employee_id, a.check_in, a.check_out, a.worked_hours,
  CASE WHEN b.employee_id IS NOT NULL THEN 'Invalid entries' ELSE a.remarks END AS remarks, a.description, a.facility
FROM cr a LEFT JOIN bad b ON b.employee_id = a.employee_id AND b.day = CAST(a.check_in AS DATE)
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
FROM flagged a LEFT JOIN w ON w.employee_id = a.employee_id AND w.check_in = a.check_in
