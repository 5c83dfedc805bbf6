-- Delivery ids that occur more than once in the access log.
SELECT record_id, count(*) AS copies FROM access_records GROUP BY record_id HAVING count(*) > 1
