-- Where an employee's first arrivals are best cut in two, if the medians of both parts are half an hour or more apart.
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
), f AS (
  SELECT employee_id, CAST(a AS DATE) AS day, min(epoch_us(a) - epoch_us(date_trunc('day', a))) AS us FROM w GROUP BY ALL
), n AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY day) AS k, count(*) OVER (PARTITION BY employee_id) AS days FROM f),
c AS (
  SELECT c.employee_id, c.k, c.day, x.k >= c.k AS later, x.us, median(x.us) OVER (PARTITION BY c.employee_id, c.k, x.k >= c.k) AS usual
  FROM n c JOIN n x ON x.employee_id = c.employee_id
  WHERE c.k > 10 AND c.k <= c.days - 9
), t AS (
  SELECT employee_id, day, CAST(sum(abs(2 * us - 2 * usual)) AS BIGINT) AS distance,
    max(usual) FILTER (NOT later) / 60000000.0 AS minutes_before, max(usual) FILTER (later) / 60000000.0 AS minutes_after
  FROM c GROUP BY employee_id, day
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY distance, day) = 1
)
SELECT employee_id, day AS changed_on, minutes_before, minutes_after FROM t WHERE abs(minutes_after - minutes_before) >= 30
