-- The streamed sliding word total ends with the batch window totals.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM word_records WHERE value IS NOT NULL
), w AS (
  SELECT epoch_us("timestamp") AS us,
         CASE WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(value, ' '), ' ')) END AS words
  FROM r
)
SELECT make_timestamptz((us // 5000000 - k) * 5000000) AS window_start,
       make_timestamptz((us // 5000000 - k) * 5000000 + 20000000) AS window_end,
       CAST(sum(words) AS BIGINT) AS words
FROM w, range(4) t(k)
GROUP BY 1, 2
