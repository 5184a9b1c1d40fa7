-- Each message with the name of its key's latest update at or before its timestamp
-- (ties broken by the greater offset); '? key' when there is none.
WITH m AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp", epoch_us("timestamp") AS b
  FROM message_records
), u AS (
  SELECT key, epoch_us("timestamp") AS b, coalesce(arg_max_null(value, "offset"), '') AS name
  FROM name_records WHERE key IS NOT NULL GROUP BY 1, 2
)
SELECT m."partition", m."offset", m.key AS uid, m.value AS msg,
       coalesce(u.name, '? ' || coalesce(m.key, 'null')) AS name, m."timestamp" AS date
FROM m ASOF LEFT JOIN u ON m.key = u.key AND m.b >= u.b
