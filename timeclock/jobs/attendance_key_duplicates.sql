-- Attendance keys held by two or more rows.
SELECT employee_id, check_in, check_out, count(*) AS row_count FROM attendance GROUP BY 1, 2, 3 HAVING count(*) >= 2
