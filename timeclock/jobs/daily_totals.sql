-- Hours, first check-in and last check-out per employee and UTC date.
SELECT employee_id, CAST(check_in AS DATE) AS day, sum(worked_hours) AS hours, min(check_in) AS first_in, max(check_out) AS last_out
FROM attendance WHERE check_in IS NOT NULL GROUP BY 1, 2
