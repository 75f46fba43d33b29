-- Employee-days checking in between 2023-12-01 and 2024-01-31.
WITH rd AS (
  SELECT DISTINCT employee_id, CAST(check_in AS DATE) AS day FROM attendance
  WHERE check_in >= TIMESTAMP '2023-12-01' AND check_in < TIMESTAMP '2024-02-01'
)
SELECT * FROM rd
