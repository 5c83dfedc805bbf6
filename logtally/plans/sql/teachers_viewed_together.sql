-- Clients that requested both of two teacher pages.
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
urls AS (
  SELECT ip_num, regexp_extract(f[4], '^[^?#]*', 0) AS url FROM rows WHERE len(f) >= 4
),
pages AS (
  SELECT DISTINCT ip_num, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject, regexp_extract(url, '[^/]*\z', 0) AS teacher
  FROM urls WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
),
named AS (
  SELECT * FROM pages WHERE subject <> '' AND teacher <> ''
)
SELECT a.subject AS subject_a, a.teacher AS teacher_a, b.subject AS subject_b, b.teacher AS teacher_b, count(*) AS clients
FROM named a JOIN named b ON a.ip_num = b.ip_num AND (a.subject < b.subject OR (a.subject = b.subject AND a.teacher < b.teacher))
GROUP BY ALL
