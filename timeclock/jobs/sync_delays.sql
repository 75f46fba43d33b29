-- Punches that later ones of their source overtook on the way, with how many and by how much.
WITH p AS (SELECT * FROM punches WHERE ts IS NOT NULL),
m AS (SELECT *, max(ts) OVER (PARTITION BY data_source ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM p)
SELECT m.id, m.data_source, m.person_id, m.facility, count(*) AS overtaken_by, (epoch_us(max(q.ts)) - epoch_us(m.ts)) / 3600000000.0 AS delay_hours
FROM m JOIN p q ON q.data_source IS NOT DISTINCT FROM m.data_source AND q.id < m.id AND q.ts > m.ts
WHERE m.latest > m.ts
GROUP BY m.id, m.data_source, m.person_id, m.facility, m.ts
