-- Three numbered copies of every url line.
SELECT CAST(c.copy_id AS INTEGER) AS copy_id, v.url
FROM course_visits v, range(3) AS c(copy_id)
