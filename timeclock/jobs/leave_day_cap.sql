-- The first ceil(days) working days of each request.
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
)
SELECT leave_id, employee_id, day, n, days FROM cap
