-- Up to five pages for each client that clients with the same interests requested.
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
  SELECT record_id, ip_num, NULL AS event_time,
         CASE WHEN len(f) >= 4 THEN regexp_extract(f[4], '^[^?#]*') END AS url
  FROM rows
),
requests AS (
  SELECT record_id, ip_num, event_time, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject, string_split(url, '/')[-1] AS teacher
  FROM timed WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') AND subject != '' AND teacher != ''
),
pages AS (
  SELECT DISTINCT ip_num, subject, teacher FROM requests
),
sizes AS (
  SELECT subject, teacher, count(*) AS n FROM pages GROUP BY subject, teacher
),
pairs AS (
  SELECT a.subject AS known_subject, a.teacher AS known_teacher, b.subject, b.teacher, count(*) AS clients
  FROM pages a JOIN pages b ON a.ip_num = b.ip_num AND (a.subject, a.teacher) != (b.subject, b.teacher)
  GROUP BY ALL
),
close AS (
  SELECT known_subject, known_teacher, p.subject, p.teacher, p.clients / sqrt(s.n * k.n) AS closeness
  FROM pairs p JOIN sizes s USING (subject, teacher) JOIN sizes k ON k.subject = known_subject AND k.teacher = known_teacher
),
scores AS (
  SELECT ip_num, c.subject, c.teacher, round(sum(closeness), 9) AS score
  FROM pages p JOIN close c ON p.subject = known_subject AND p.teacher = known_teacher
  WHERE NOT EXISTS (SELECT 1 FROM pages o WHERE o.ip_num = p.ip_num AND o.subject = c.subject AND o.teacher = c.teacher)
  GROUP BY ip_num, c.subject, c.teacher
)
SELECT ip_num, CAST(rn AS INTEGER) AS rn, subject, teacher, score
FROM (SELECT *, row_number() OVER (PARTITION BY ip_num ORDER BY score DESC, subject, teacher) AS rn FROM scores) WHERE rn <= 5
