-- Minutes late after 10:00 and early before 19:00, local, per UTC check-in day.
WITH d AS (SELECT employee_id, CAST(check_in AS DATE) AS day, min(check_in) + INTERVAL 330 MINUTE AS fi, max(check_out) + INTERVAL 330 MINUTE AS lo
  FROM attendance WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false) AND check_in IS NOT NULL GROUP BY 1, 2),
m AS (SELECT employee_id, day, (epoch_us(fi) - epoch_us(date_trunc('day', fi)) - 36000000000) / 60000000.0 AS late,
  (68400000000 - (epoch_us(lo) - epoch_us(date_trunc('day', lo)))) / 60000000.0 AS early FROM d)
SELECT employee_id, day, CASE WHEN late > 0 THEN late END AS late_minutes, CASE WHEN early > 0 THEN early END AS early_minutes FROM m
