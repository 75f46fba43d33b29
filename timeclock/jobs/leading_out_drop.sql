-- All hour-filtered punches except a local day's first punch when it is the source's exit token.
WITH p AS (
  SELECT id, ts, person_id, direction, data_source,
    row_number() OVER (PARTITION BY data_source, person_id, CAST(ts AS DATE) ORDER BY ts, id) AS rn
  FROM punches WHERE hour(ts) BETWEEN 5 AND 23
)
SELECT id, ts, person_id, direction, data_source FROM p
WHERE NOT (rn = 1 AND coalesce(direction = CASE data_source WHEN 'MSSQL' THEN 'out' WHEN 'MSACCESS' THEN 'main door Out' END, false))
