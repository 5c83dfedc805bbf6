-- Geometric mean of all non-null salaries.
SELECT CASE
    WHEN count(x) = 0 THEN CAST('NaN' AS DOUBLE)
    WHEN count(x) = 1 THEN any_value(x)
    WHEN count_if(isnan(x)) > 0 THEN CAST('NaN' AS DOUBLE)
    WHEN count_if(x = 0) > 0 THEN 0.0
    WHEN count_if(x < 0) % 2 = 1 THEN CAST('NaN' AS DOUBLE)
    ELSE exp(avg(ln(abs(x))) FILTER (WHERE x <> 0 AND NOT isnan(x)))
  END AS gm, count(x) AS n
FROM (SELECT CAST(salary AS DOUBLE) AS x FROM staff_salary)
