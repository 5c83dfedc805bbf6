-- Geometric mean of the values per age.
WITH trimmed AS (
  SELECT line_no, line, regexp_replace(line, ',+\z', '') AS body FROM person_records
),
fields AS (
  SELECT line_no, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS f FROM trimmed
),
persons AS (
  SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age,
         CAST(f[4] AS DOUBLE) AS value
  FROM fields
  WHERE len(f) >= 4
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND (f[4] = 'NaN' OR regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
)
SELECT age, CASE
    WHEN count(x) = 0 THEN CAST('NaN' AS DOUBLE)
    WHEN count(x) = 1 THEN any_value(x)
    WHEN count_if(isnan(x)) > 0 THEN CAST('NaN' AS DOUBLE)
    WHEN count_if(x = 0) > 0 THEN 0.0
    WHEN count_if(x < 0) % 2 = 1 THEN CAST('NaN' AS DOUBLE)
    ELSE exp(avg(ln(abs(x))) FILTER (WHERE x <> 0 AND NOT isnan(x)))
  END AS gm, count(x) AS n
FROM (SELECT age, value AS x FROM persons) GROUP BY age
