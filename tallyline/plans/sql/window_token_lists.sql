-- All tokens per 20 s window sliding by 5 s, in (timestamp, partition, offset) order.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM word_records WHERE value IS NOT NULL
), w AS (
  SELECT epoch_us("timestamp") AS us, "partition", "offset",
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM r
)
SELECT make_timestamptz((us // 5000000 - k) * 5000000) AS window_start,
       make_timestamptz((us // 5000000 - k) * 5000000 + 20000000) AS window_end,
       flatten(list(tokens ORDER BY us, "partition", "offset")) AS tokens
FROM w, range(4) t(k)
GROUP BY 1, 2
