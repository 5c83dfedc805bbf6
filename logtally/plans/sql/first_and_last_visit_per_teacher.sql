-- First and last view time per teacher over every row of the course log.
SELECT regexp_extract(url, '[^/]*\z', 0) AS teacher, min(visited_at) AS first_visited_at, max(visited_at) AS last_visited_at
FROM course_visits GROUP BY 1
