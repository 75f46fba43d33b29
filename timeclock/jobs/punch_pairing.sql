-- k-th entry paired with k-th exit per staged person and local day, in local time.
WITH p AS (
  SELECT id, ts, person_id, direction, CAST(ts AS DATE) AS day,
    lead(coalesce(direction, '')) OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY id) AS nxt,
    row_number() OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY ts, id) AS rn
  FROM punches WHERE data_source = 'MSSQL' AND hour(ts) BETWEEN 5 AND 23
), k AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, day, direction ORDER BY ts, id) AS k
  FROM p
  WHERE (nxt IS NULL OR nxt <> coalesce(direction, ''))
    AND NOT (rn = 1 AND coalesce(direction = 'out', false))
    AND direction IN ('in', 'out')
)
SELECT i.person_id, i.day, i.k, i.id AS in_id, i.ts AS check_in, o.id AS out_id, o.ts AS check_out
FROM k i LEFT JOIN k o ON o.direction = 'out' AND o.person_id IS NOT DISTINCT FROM i.person_id AND o.day = i.day AND o.k = i.k
WHERE i.direction = 'in'
