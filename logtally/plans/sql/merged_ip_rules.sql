-- Ranges of each province after joining overlapping and adjacent rules.
WITH rule_fields AS (
  SELECT string_split(line, '|') AS f FROM ip_ranges
),
rules AS (
  SELECT DISTINCT f[7] AS province, CAST(f[3] AS BIGINT) AS snum, CAST(f[4] AS BIGINT) AS enum
  FROM rule_fields WHERE CAST(f[3] AS BIGINT) <= CAST(f[4] AS BIGINT)
),
starts AS (
  SELECT DISTINCT province, snum FROM rules r WHERE NOT EXISTS (
    SELECT 1 FROM rules o WHERE o.province = r.province AND o.snum < r.snum AND o.enum >= r.snum - 1)
),
placed AS (
  SELECT r.province, r.enum, (SELECT max(s.snum) FROM starts s WHERE s.province = r.province AND s.snum <= r.snum) AS snum
  FROM rules r
)
SELECT province, snum, max(enum) AS enum, count(*) AS rules FROM placed GROUP BY province, snum
