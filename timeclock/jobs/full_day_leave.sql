-- Full-day leave rows of requests of a day or more.
WITH el AS (
  SELECT l.id AS leave_id, l.employee_id, l.private_name, abs(l.number_of_days) AS days,
         l.date_from + INTERVAL 330 MINUTE AS local_from, l.date_to + INTERVAL 330 MINUTE AS local_to,
         l.holiday_status_id
  FROM leaves l
  WHERE l.holiday_status_id IN (SELECT id FROM leave_types)
    AND l.state IS NOT NULL AND l.state <> 'refuse'
    AND l.date_from >= TIMESTAMP '2024-01-01' AND l.date_from < TIMESTAMP '2025-01-01'
),
hd AS (SELECT DISTINCT CAST(check_in AS DATE) AS d FROM attendance WHERE remarks = 'public holidays'),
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
  FROM attendance WHERE check_in IS NOT NULL GROUP BY 1, 2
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
)
SELECT leave_id, employee_id, check_in, check_out, CAST(worked_hours AS DOUBLE) AS worked_hours, remarks, description, facility FROM rows WHERE placement = 'full'
