-- Credited leave requests of 2024, shifted to local time.
WITH el AS (
  SELECT l.id AS leave_id, l.employee_id, l.private_name, abs(l.number_of_days) AS days,
         l.date_from + INTERVAL 330 MINUTE AS local_from, l.date_to + INTERVAL 330 MINUTE AS local_to,
         l.holiday_status_id
  FROM leaves l
  WHERE l.holiday_status_id IN (SELECT id FROM leave_types)
    AND l.state IS NOT NULL AND l.state <> 'refuse'
    AND l.date_from >= TIMESTAMP '2024-01-01' AND l.date_from < TIMESTAMP '2025-01-01'
)
SELECT leave_id, employee_id, private_name, days, local_from, local_to FROM el
