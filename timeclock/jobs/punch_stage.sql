-- Raw lines staged as file-source punches, ids in record order.
WITH raw AS (SELECT row_number() OVER (ORDER BY record_no) AS line_no, * FROM raw_punches)
SELECT line_no AS id, strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts, CAST(pid AS BIGINT) AS person_id, first_name AS emp_code,
  io_status AS direction, 'MSACCESS' AS data_source, 'Harbour View Centre' AS facility, CAST(NULL AS VARCHAR) AS errors_desc
FROM raw WHERE pid IS NOT NULL
