-- Local-day register of punched rows.
SELECT employee_id, CAST(check_in + INTERVAL 330 MINUTE AS DATE) AS local_day, min(check_in) + INTERVAL 330 MINUTE AS first_in,
  max(check_out) + INTERVAL 330 MINUTE AS last_out, count(*) AS sessions, sum(worked_hours) AS hours
FROM attendance WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false) AND check_in IS NOT NULL GROUP BY 1, 2
