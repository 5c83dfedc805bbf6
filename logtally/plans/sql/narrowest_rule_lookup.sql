-- Province of every well-formed access row by the narrowest rule that holds its client.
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
rule_fields AS (
  SELECT rule_id, string_split(line, '|') AS f FROM ip_ranges
),
rule_lines AS (
  SELECT rule_id, CAST(f[3] AS BIGINT) AS snum, CAST(f[4] AS BIGINT) AS enum, f[7] AS province FROM rule_fields
),
rules AS (
  SELECT DISTINCT snum, enum, province FROM rule_lines WHERE snum <= enum
),
found AS (
  SELECT a.ip_num, u.*, row_number() OVER (PARTITION BY a.ip_num ORDER BY u.enum - u.snum, u.snum DESC, u.province) AS rn
  FROM (SELECT DISTINCT ip_num FROM rows) a JOIN rules u ON a.ip_num BETWEEN u.snum AND u.enum
)
SELECT record_id, ip_num, coalesce(province, '未知') AS province, snum, enum
FROM rows LEFT JOIN (SELECT * FROM found WHERE rn = 1) USING (ip_num)
