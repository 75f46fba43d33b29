-- Distinct device-person local days.
SELECT DISTINCT data_source, person_id, CAST(ts AS DATE) AS day FROM punches
