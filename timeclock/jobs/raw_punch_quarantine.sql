-- Raw lines with the first reason they cannot be staged or paired.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY record_no, datetime, pid, first_name, last_name, card_number, device_name,
    event_point, verify_type, io_status, event_description, remarks ORDER BY record_no) AS copy FROM raw_punches
), j AS (
  SELECT record_no, pid, datetime, io_status,
    CASE WHEN pid IS NULL THEN 'no_pid'
         WHEN NOT regexp_full_match(pid, '[0-9]+') THEN 'bad_pid'
         WHEN datetime IS NULL OR NOT regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_datetime'
         WHEN NOT coalesce(io_status IN ('main door In', 'main door Out'), false) THEN 'unknown_direction'
         WHEN copy > 1 THEN 'repeat' END AS reason
  FROM r
)
SELECT * FROM j WHERE reason IS NOT NULL
