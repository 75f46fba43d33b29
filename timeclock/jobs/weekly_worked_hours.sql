-- Worked and credited hours per employee and local week.
SELECT employee_id, CAST(date_trunc('week', CAST(check_in + INTERVAL 330 MINUTE AS DATE)) AS DATE) AS week_start,
  coalesce(sum(worked_hours) FILTER (WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)), 0.0) AS worked_hours,
  coalesce(sum(worked_hours) FILTER (WHERE NOT (NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false))), 0.0) AS credited_hours
FROM attendance WHERE check_in IS NOT NULL GROUP BY 1, 2
