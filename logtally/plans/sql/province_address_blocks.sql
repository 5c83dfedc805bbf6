-- Fewest address blocks per province: the largest blocks that lie wholly inside a merged range.
WITH rule_fields AS (
  SELECT rule_id, string_split(line, '|') AS f FROM ip_ranges
),
rule_lines AS (
  SELECT rule_id, CAST(f[3] AS BIGINT) AS snum, CAST(f[4] AS BIGINT) AS enum, f[7] AS province FROM rule_fields
),
rules AS (
  SELECT DISTINCT snum, enum, province FROM rule_lines WHERE snum <= enum
),
clipped AS (
  SELECT DISTINCT province, greatest(snum, 0) AS snum, least(enum, 4294967295) AS enum FROM rules
  WHERE enum >= 0 AND snum <= 4294967295
),
marked AS (
  SELECT *, coalesce(snum > max(enum) OVER (PARTITION BY province ORDER BY snum, enum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS opens
  FROM clipped
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY province ORDER BY snum, enum ROWS UNBOUNDED PRECEDING) AS part FROM marked
),
merged AS (
  SELECT province, min(snum) AS s, max(enum) AS e FROM numbered GROUP BY province, part
),
sized AS (
  SELECT province, s, e, p, CAST(1 AS BIGINT) << (32 - p) AS size FROM merged, (SELECT unnest(range(0, 33)) AS p)
),
-- A block belongs to the answer when it lies inside the range and the block of twice its size does not. Such
-- blocks can only be the first or the last of their size inside the range.
inside AS (
  SELECT province, s, e, p, size, (s + size - 1) // size AS first, (e + 1) // size - 1 AS last FROM sized
),
blocks AS (
  SELECT DISTINCT province, s, e, p, size, unnest([first, last]) * size AS start FROM inside WHERE first <= last
)
SELECT province, concat_ws('.', start // 16777216, start // 65536 % 256, start // 256 % 256, start % 256) || '/' || p AS cidr, size AS addresses
FROM blocks
WHERE p = 0 OR start // (2 * size) * 2 * size < s OR start // (2 * size) * 2 * size + 2 * size - 1 > e
