-- Requests and failures of every url without its query and fragment.
WITH fields AS (
  SELECT string_split(line, '|') AS f FROM access_records
),
rows AS (
  SELECT regexp_extract(f[4], '^[^?#]*') AS page, f[5] AS status FROM fields WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]{3}')
)
SELECT page, count(*) AS requests, count(*) FILTER (status LIKE '4%') AS client_errors, count(*) FILTER (status LIKE '5%') AS server_errors,
       count(*) FILTER (status LIKE '4%' OR status LIKE '5%') / count(*) AS error_share
FROM rows GROUP BY page
