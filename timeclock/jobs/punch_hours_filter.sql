-- Punches from 05:00 to the end of 23:59 local time.
SELECT id, ts, person_id, direction, data_source FROM punches WHERE hour(ts) BETWEEN 5 AND 23
