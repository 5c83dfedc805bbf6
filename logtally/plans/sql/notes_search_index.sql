-- Files of every word, those using it most first.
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
counts AS (
  SELECT word, file_name, count(*) AS cnt FROM words WHERE word <> '' GROUP BY ALL
)
SELECT word, count(*) AS n_files, list({'file_name': file_name, 'cnt': cnt} ORDER BY cnt DESC, file_name) AS files
FROM counts GROUP BY word
