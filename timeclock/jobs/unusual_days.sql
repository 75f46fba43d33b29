-- Days whose hours differ from the median of the 28 dates before by more than five times the median distance from it.
WITH p AS (
  SELECT id, ts, person_id, direction, facility, CAST(ts AS DATE) AS day,
    lead(coalesce(direction, '')) OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY id) AS nxt,
    row_number() OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY ts, id) AS rn
  FROM punches WHERE data_source = 'MSSQL' AND hour(ts) BETWEEN 5 AND 23
), k AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, day, direction ORDER BY ts, id) AS k
  FROM p
  WHERE (nxt IS NULL OR nxt <> coalesce(direction, ''))
    AND NOT (rn = 1 AND coalesce(direction = 'out', false))
    AND direction IN ('in', 'out')
), s AS (
  SELECT i.person_id, i.id AS in_id, i.ts AS check_in, o.ts AS check_out, i.facility
  FROM k i LEFT JOIN k o ON o.direction = 'out' AND o.person_id IS NOT DISTINCT FROM i.person_id AND o.day = i.day AND o.k = i.k
  WHERE i.direction = 'in'
), m AS (
  SELECT DISTINCT n.emp_seq_id AS person_id, e.id AS employee_id
  FROM enrolments n
  JOIN employees e ON upper(replace(n.emp_name, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
  WHERE upper(replace(n.emp_name, ' ', '')) <> '' AND e.active
), w AS (
  SELECT m.employee_id, s.check_in AS a, s.check_out AS b FROM s JOIN m ON m.person_id = s.person_id
), d AS (
  SELECT employee_id, CAST(a AS DATE) AS day, CAST(sum(epoch_us(b) - epoch_us(a)) AS BIGINT) AS us FROM w WHERE b IS NOT NULL GROUP BY ALL
), u AS (
  SELECT d.employee_id, d.day, d.us, CAST(2 * median(p.us) AS BIGINT) AS usual, list(p.us) AS past
  FROM d JOIN d p ON p.employee_id = d.employee_id AND p.day BETWEEN d.day - 28 AND d.day - 1
  GROUP BY ALL HAVING count(*) >= 10
), x AS (
  SELECT employee_id, day, us, usual, CAST(2 * median(abs(2 * q - usual)) AS BIGINT) AS spread
  FROM (SELECT *, unnest(past) AS q FROM u) GROUP BY ALL
)
SELECT employee_id, day, us / 3600000000.0 AS hours, usual / 7200000000.0 AS usual_hours, spread / 14400000000.0 AS spread
FROM x WHERE 2 * abs(2 * us - usual) > 5 * spread
