-- Each row is cut into the local dates it touches; office time is what lies between 10:00 and 19:00 of each.
WITH p AS (
  SELECT employee_id, check_in + INTERVAL 330 MINUTE AS a, check_out + INTERVAL 330 MINUTE AS b, check_out > check_in AS covers
  FROM attendance WHERE facility IS NULL OR facility NOT IN ('PUBLIC_HOLIDAY', 'LEAVE')
), d AS (
  SELECT employee_id, a, b, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM p WHERE covers
), h AS (
  SELECT employee_id,
    sum(greatest(0, epoch_us(least(b, day + INTERVAL 19 HOUR)) - epoch_us(greatest(a, day + INTERVAL 10 HOUR)))) AS office,
    sum(epoch_us(least(b, day + INTERVAL 1 DAY)) - epoch_us(greatest(a, day))) AS covered
  FROM d GROUP BY employee_id
)
SELECT e.employee_id, coalesce(h.office, 0) / 3600000000.0 AS office_hours,
  coalesce(h.covered - h.office, 0) / 3600000000.0 AS outside_hours
FROM (SELECT DISTINCT employee_id FROM p) e LEFT JOIN h USING (employee_id)
