-- Most requests of each client within 60 minutes, and when the first such span starts.
WITH fields AS (
  SELECT record_id, received_at, string_split(line, '|') AS f FROM access_records
),
parsed AS (
  SELECT record_id, received_at, f, f[2] AS ip,
         string_split(regexp_replace(f[2], '\.+\z', ''), '.') AS frags
  FROM fields WHERE len(f) >= 2
),
rows AS (
  SELECT record_id, received_at, f, ip,
         list_reduce(list_transform(frags, lambda x: TRY_CAST(x AS BIGINT)), lambda acc, x: (acc << 8) | x) AS ip_num
  FROM parsed
  WHERE list_bool_and(list_transform(frags, lambda x: regexp_full_match(x, '[0-9]{1,10}')))
),
timed AS (
  SELECT DISTINCT record_id, ip_num, CAST(f[1] AS BIGINT) AS ts FROM rows WHERE regexp_full_match(f[1], '[0-9]{1,12}')
),
spans AS (
  SELECT ip_num, ts, count(*) OVER (PARTITION BY ip_num ORDER BY ts RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS sent FROM timed
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ip_num) AS requests, row_number() OVER (PARTITION BY ip_num ORDER BY sent DESC, ts) AS rn FROM spans
)
SELECT ip_num, requests, sent AS peak, to_timestamp(ts) AS peak_start FROM ranked WHERE rn = 1
