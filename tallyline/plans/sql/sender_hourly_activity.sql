-- Per sender and hour: distinct messages, words (single-space split, trailing spaces dropped),
-- first and last message time, and the name of the sender's last update in or before that hour.
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp", epoch_us("timestamp") // 3600000000 AS b
  FROM message_records
), u AS (
  SELECT key, epoch_us("timestamp") // 3600000000 AS b, coalesce(arg_max_null(value, "offset"), '') AS name
  FROM name_records WHERE key IS NOT NULL GROUP BY 1, 2
), named AS (
  SELECT m.*, coalesce(u.name, '? ' || coalesce(m.key, 'null')) AS name
  FROM m ASOF LEFT JOIN u ON m.key = u.key AND m.b >= u.b
)
SELECT make_timestamptz(b * 3600000000) AS hour, key AS uid, name, count(*) AS messages,
       CAST(sum(CASE WHEN value IS NULL THEN 0 WHEN value = '' THEN 1 WHEN rtrim(value, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS words,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM named
GROUP BY b, key, name
