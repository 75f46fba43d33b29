-- Open, negative or zero-length punched rows.
SELECT * FROM (SELECT employee_id, check_in, check_out, facility,
  CASE WHEN check_out IS NULL THEN 'open' WHEN check_out < check_in THEN 'negative' WHEN check_out = check_in THEN 'zero' END AS anomaly
  FROM attendance WHERE NOT coalesce(facility IN ('PUBLIC_HOLIDAY', 'LEAVE'), false)) WHERE anomaly IS NOT NULL
