-- Views per teacher and week beside the week before.
WITH views AS (
  SELECT visit_id, url, visited_at,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:.]*)[^/]*/', 1) AS subject,
         regexp_extract(url, '[^/]*\z', 0) AS teacher
  FROM course_visits
  WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
),
weeks AS (
  SELECT CAST(date_trunc('week', visited_at) AS DATE) AS week, subject, teacher, count(*) AS cnt
  FROM views WHERE visited_at IS NOT NULL GROUP BY ALL
),
spans AS (
  SELECT week, subject, teacher FROM weeks
  UNION SELECT CAST(week + 7 AS DATE), subject, teacher FROM weeks WHERE week < (SELECT max(week) FROM weeks)
)
SELECT s.week, s.subject, s.teacher, coalesce(c.cnt, 0) AS cnt, coalesce(p.cnt, 0) AS prev_cnt,
       coalesce(c.cnt, 0) - coalesce(p.cnt, 0) AS change
FROM spans s
LEFT JOIN weeks c ON c.week = s.week AND c.subject = s.subject AND c.teacher = s.teacher
LEFT JOIN weeks p ON p.week = s.week - 7 AND p.subject = s.subject AND p.teacher = s.teacher
