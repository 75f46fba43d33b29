-- Days with both a leave row and a punched row.
SELECT employee_id, CAST(check_in AS DATE) AS day, sum(worked_hours) FILTER (WHERE facility = 'LEAVE') AS leave_hours,
  sum(worked_hours) FILTER (WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)) AS worked_hours
FROM attendance WHERE check_in IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE facility = 'LEAVE') > 0 AND count(*) FILTER (WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)) > 0
