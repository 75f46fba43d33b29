-- Punches without error text.
SELECT id, ts, person_id, direction, errors_desc FROM punches
WHERE coalesce(length(trim(errors_desc, ' ')), 0) = 0
