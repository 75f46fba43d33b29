-- Direction texts that are neither token of their punch's source.
SELECT data_source, person_id, direction, count(*) AS punch_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM punches
WHERE (data_source = 'MSSQL' AND (direction IS NULL OR direction NOT IN ('in', 'out')))
   OR (data_source = 'MSACCESS' AND (direction IS NULL OR direction NOT IN ('main door In', 'main door Out')))
GROUP BY ALL
