-- Last punch of each run of equal directions, in id order, per source, person and local day.
WITH p AS (
  SELECT id, ts, person_id, direction, data_source,
    lead(coalesce(direction, '')) OVER (PARTITION BY data_source, person_id, CAST(ts AS DATE) ORDER BY id) AS nxt
  FROM punches WHERE hour(ts) BETWEEN 5 AND 23
)
SELECT id, ts, person_id, direction, data_source FROM p
WHERE nxt IS NULL OR nxt <> coalesce(direction, '')
