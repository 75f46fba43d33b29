-- Attendance without the facility's rows of the batch's latest local month.
WITH m AS (SELECT date_trunc('month', max(ts)) AS s FROM punches WHERE data_source = 'MSSQL')
SELECT a.* FROM attendance a, m WHERE NOT coalesce(a.facility = 'Riverside Tech Park'
  AND a.check_in + INTERVAL 330 MINUTE >= m.s AND a.check_in + INTERVAL 330 MINUTE < m.s + INTERVAL 1 MONTH, false)
