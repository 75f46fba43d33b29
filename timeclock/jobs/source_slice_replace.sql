-- Staged punches with the file source's slice replaced by the staged file.
WITH others AS (SELECT * FROM punches WHERE data_source IS DISTINCT FROM 'MSACCESS'),
base AS (SELECT coalesce(max(id), 0) AS b FROM others),
raw AS (SELECT row_number() OVER (ORDER BY record_no) AS line_no, * FROM raw_punches)
SELECT * FROM others
UNION ALL
SELECT line_no + base.b, strptime(datetime, '%Y-%m-%d %H:%M:%S'), CAST(pid AS BIGINT), first_name, io_status, 'MSACCESS', 'Harbour View Centre', CAST(NULL AS VARCHAR)
FROM raw, base WHERE pid IS NOT NULL
