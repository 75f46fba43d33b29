-- The most people at once per site and local day, and the first moment of it: everyone present at each arrival or midnight is counted.
WITH r AS (
  SELECT DISTINCT facility, employee_id, check_in + INTERVAL 330 MINUTE AS a, check_out + INTERVAL 330 MINUTE AS b
  FROM attendance WHERE facility NOT IN ('PUBLIC_HOLIDAY', 'LEAVE') AND check_in < check_out
), d AS (
  SELECT facility, employee_id, greatest(a, CAST(g AS TIMESTAMP)) AS a, least(b, CAST(g AS TIMESTAMP) + INTERVAL 1 DAY) AS b, CAST(g AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS g FROM r)
), m AS (SELECT DISTINCT facility, day, a AS moment FROM d),
n AS (
  SELECT m.facility, m.day, m.moment, count(DISTINCT d.employee_id) AS people
  FROM m JOIN d ON d.facility = m.facility AND d.day = m.day AND d.a <= m.moment AND m.moment < d.b
  GROUP BY ALL
)
SELECT facility, day, people AS peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY facility, day ORDER BY people DESC, moment) = 1
