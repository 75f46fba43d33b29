-- Attendance without holiday and leave credit rows.
SELECT * FROM attendance WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)
