-- The three most viewed teachers per UTC day and subject.
WITH views AS (
  SELECT visit_id, url, visited_at,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject,
         regexp_extract(url, '[^/]*\z', 0) AS teacher
  FROM course_visits
  WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
),
pairs AS (
  SELECT subject, teacher, count(*) AS cnt FROM views GROUP BY subject, teacher
),
daily AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch_us(visited_at) / 86400000000) AS INTEGER) AS day,
         subject, teacher, count(*) AS cnt
  FROM views WHERE visited_at IS NOT NULL GROUP BY ALL
)
SELECT day, subject, teacher, cnt, rn FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, subject ORDER BY cnt DESC, teacher) AS INTEGER) AS rn
  FROM daily)
WHERE rn <= 3
