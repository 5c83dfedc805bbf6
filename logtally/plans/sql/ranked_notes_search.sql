-- Files that fit the search 'café juniper 数据' best (BM25).
WITH toks AS (
  SELECT line_id, file_name,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM text_lines
),
words AS (
  SELECT line_id, file_name, CAST(p AS INTEGER) AS pos, t[p + 1] AS word
  FROM (SELECT line_id, file_name, t, unnest(range(len(t))) AS p FROM toks)
),
sizes AS (
  SELECT file_name, count(*) AS len, avg(count(*)) OVER () AS average, count(*) OVER () AS n FROM words WHERE word != '' GROUP BY file_name
),
found AS (
  SELECT file_name, word, count(*) AS tf FROM words WHERE word IN ('café', 'juniper', '数据') GROUP BY file_name, word
),
weighed AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS df FROM found JOIN sizes USING (file_name)
)
SELECT file_name, count(*) AS matched,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / average))) AS score
FROM weighed GROUP BY file_name
