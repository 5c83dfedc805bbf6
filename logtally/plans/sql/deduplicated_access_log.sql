-- One row per delivery of the access log.
SELECT record_id, arg_min(line, (received_at, line)) AS line, min(received_at) AS received_at FROM access_records GROUP BY record_id
