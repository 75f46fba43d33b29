-- Distinct employees on site per facility and local clock hour.
WITH r AS (SELECT facility, employee_id, check_in + INTERVAL 330 MINUTE AS a, check_out + INTERVAL 330 MINUTE AS b FROM attendance
  WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false) AND facility IS NOT NULL AND check_in IS NOT NULL AND check_out IS NOT NULL AND check_in < check_out),
h AS (SELECT facility, employee_id, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM r)
SELECT facility, hour, count(DISTINCT employee_id) AS employees FROM h GROUP BY 1, 2
