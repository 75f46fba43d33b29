-- Punches repeated under different ids.
SELECT data_source, person_id, ts, direction, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM punches GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
