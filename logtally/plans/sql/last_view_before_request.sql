-- Every request of a teacher page with the page's latest earlier view; the highest visit_id of several.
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
  SELECT record_id, ip_num, to_timestamp(CAST(f[1] AS BIGINT)) AS event_time,
         CASE WHEN len(f) >= 4 THEN regexp_extract(f[4], '^[^?#]*') END AS url
  FROM rows WHERE regexp_full_match(f[1], '[0-9]{1,12}')
),
requests AS (
  SELECT record_id, ip_num, event_time, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject, string_split(url, '/')[-1] AS teacher
  FROM timed WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') AND subject != '' AND teacher != ''
),
cut AS (
  SELECT visit_id, visited_at, regexp_extract(url, '^[^?#]*') AS url FROM course_visits WHERE visited_at IS NOT NULL
),
views AS (
  SELECT visited_at, max(visit_id) AS visit_id, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject, string_split(url, '/')[-1] AS teacher
  FROM cut WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') AND subject != '' AND teacher != ''
  GROUP BY visited_at, subject, teacher
)
SELECT r.record_id, r.subject, r.teacher, r.event_time, v.visit_id, v.visited_at
FROM requests r ASOF LEFT JOIN (SELECT *, CAST(visited_at AS TIMESTAMPTZ) AS seen FROM views) v
  ON r.subject = v.subject AND r.teacher = v.teacher AND r.event_time > v.seen
