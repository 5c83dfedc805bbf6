-- Clients of each first week that came back in later weeks.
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
weeks AS (
  SELECT DISTINCT ip_num, date_trunc('week', to_timestamp(CAST(f[1] AS BIGINT)) AT TIME ZONE 'UTC')::DATE AS week
  FROM rows WHERE regexp_full_match(f[1], '[0-9]{1,12}')
),
cohorts AS (
  SELECT ip_num, week, min(week) OVER (PARTITION BY ip_num) AS cohort_week FROM weeks
),
sizes AS (
  SELECT cohort_week, count(DISTINCT ip_num) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS clients, cohort_size, count(*) / cohort_size AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
