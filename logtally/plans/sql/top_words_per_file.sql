-- The three most frequent tokens of every file.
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
counted AS (SELECT file_name, word, count(*) AS cnt FROM words GROUP BY file_name, word)
SELECT file_name, word, cnt, rn FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) AS INTEGER) AS rn FROM counted)
WHERE rn <= 3
