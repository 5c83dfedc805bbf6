-- One row per subject with its three most viewed teachers as an ordered list.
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
ranked AS (
  SELECT subject, teacher, cnt, row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, teacher) AS rn
  FROM pairs
)
SELECT subject, list({'teacher': teacher, 'cnt': cnt} ORDER BY rn) AS items
FROM ranked WHERE rn <= 3 GROUP BY subject
