-- Sessions of the first quarter that only the punches or only stored attendance holds.
WITH staged_part AS (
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
  )
  SELECT s.in_id AS punch_id, m.employee_id,
    s.check_in - INTERVAL 330 MINUTE AS check_in, s.check_out - INTERVAL 330 MINUTE AS check_out,
    (epoch_us(s.check_out) - epoch_us(s.check_in)) / 3600000000.0 AS worked_hours, s.facility
  FROM s JOIN m ON m.person_id = s.person_id
), exported_part AS (
  WITH raw AS (SELECT row_number() OVER (ORDER BY record_no) AS line_no, * FROM raw_punches),
  staged AS (
    SELECT line_no AS id, strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts, CAST(pid AS BIGINT) AS person_id,
           first_name AS emp_code, io_status AS direction
    FROM raw WHERE pid IS NOT NULL
  ),
  p AS (
    SELECT id, ts, person_id, direction, CAST(ts AS DATE) AS day,
      lead(coalesce(direction, '')) OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY id) AS nxt,
      row_number() OVER (PARTITION BY person_id, CAST(ts AS DATE) ORDER BY ts, id) AS rn
    FROM staged WHERE hour(ts) BETWEEN 5 AND 23
  ), k AS (
    SELECT *, row_number() OVER (PARTITION BY person_id, day, direction ORDER BY ts, id) AS k
    FROM p
    WHERE (nxt IS NULL OR nxt <> coalesce(direction, ''))
      AND NOT (rn = 1 AND coalesce(direction = 'main door Out', false))
      AND direction IN ('main door In', 'main door Out')
  ), s AS (
    SELECT i.person_id, i.id AS in_id, i.ts AS check_in, o.ts AS check_out
    FROM k i LEFT JOIN k o ON o.direction = 'main door Out' AND o.person_id IS NOT DISTINCT FROM i.person_id AND o.day = i.day AND o.k = i.k
    WHERE i.direction = 'main door In'
  ),
  m AS (
    SELECT DISTINCT st.person_id, e.id AS employee_id
    FROM staged st JOIN employees e ON upper(replace(st.emp_code, ' ', '')) = upper(replace(e.emp_id, ' ', ''))
    WHERE upper(replace(st.emp_code, ' ', '')) <> '' AND e.active
  ),
  offers AS (
    SELECT s.in_id AS punch_id, m.employee_id,
      s.check_in - INTERVAL 330 MINUTE AS check_in, s.check_out - INTERVAL 330 MINUTE AS check_out,
      CAST(NULL AS DOUBLE) AS worked_hours, 'Harbour View Centre' AS facility
    FROM s JOIN m ON m.person_id = s.person_id
  )
  SELECT employee_id, check_in, check_out, worked_hours, facility FROM offers
), supported AS (
  SELECT employee_id, check_in, check_out FROM staged_part
  UNION SELECT employee_id, check_in, check_out FROM exported_part
), stored AS (
  SELECT employee_id, check_in, check_out FROM attendance
  WHERE facility IS NULL OR facility NOT IN ('PUBLIC_HOLIDAY', 'LEAVE')
), differing AS (
  (SELECT *, 'punches' AS found_in FROM (SELECT * FROM supported EXCEPT SELECT * FROM stored))
  UNION ALL
  (SELECT *, 'attendance' FROM (SELECT * FROM stored EXCEPT SELECT * FROM supported))
)
SELECT * FROM differing
WHERE CAST(check_in + INTERVAL 330 MINUTE AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
