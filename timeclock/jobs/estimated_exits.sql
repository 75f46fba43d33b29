-- A likely exit for each open session: the employee's mean exit hour, drawn towards the site's as by ten exits.
WITH p AS (
  SELECT employee_id, check_in, check_out, facility, date_trunc('day', check_in + INTERVAL 330 MINUTE) AS midnight
  FROM attendance WHERE coalesce(facility, '') NOT IN ('PUBLIC_HOLIDAY', 'LEAVE')
), h AS (
  SELECT employee_id, facility, (epoch_us(check_out + INTERVAL 330 MINUTE) - epoch_us(midnight)) / 3600000000.0 AS hour
  FROM p WHERE check_out > check_in
), e AS (SELECT employee_id, count(*) AS n, avg(hour) AS hour FROM h GROUP BY 1),
s AS (SELECT facility, avg(hour) AS hour FROM h GROUP BY 1),
o AS (
  SELECT DISTINCT p.employee_id, p.check_in, p.facility, p.midnight,
    CASE WHEN e.n IS NULL THEN s.hour WHEN s.hour IS NULL THEN e.hour ELSE (e.n * e.hour + 10 * s.hour) / (e.n + 10) END AS exit_hour,
    (SELECT min(q.check_in) FROM p q WHERE q.employee_id = p.employee_id AND q.check_in > p.check_in) AS next_in
  FROM p LEFT JOIN e ON e.employee_id = p.employee_id LEFT JOIN s ON s.facility IS NOT DISTINCT FROM p.facility
  WHERE p.check_out IS NULL
), g AS (SELECT *, midnight - INTERVAL 330 MINUTE + to_seconds(CAST(round(exit_hour * 3600) AS BIGINT)) AS guess FROM o)
SELECT employee_id, check_in, facility, exit_hour, CASE WHEN guess > check_in THEN least(guess, next_in) END AS estimated_out FROM g
